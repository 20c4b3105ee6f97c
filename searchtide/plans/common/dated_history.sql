-- The by-date history rows that have a valid date.
SELECT *, try_cast(score_date AS DATE) AS score_day
FROM date_history
WHERE length(score_date) = 10 AND score_day::VARCHAR = score_date
