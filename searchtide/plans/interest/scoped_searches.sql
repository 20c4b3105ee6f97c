SELECT search_id, ts, keyword, geocode
FROM {{distinct_searches}}
WHERE keyword IN {{tracked_keywords}} AND geo = 'AR' AND category = 396
    AND search_day BETWEEN '2023-07-31' AND '2023-08-31'
