-- The first day of the by-date window that the columns as_of and timeframe describe.
(as_of - to_months(CASE WHEN timeframe = 'today 3-m' THEN 3 ELSE 1 END))::DATE
