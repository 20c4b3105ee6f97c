WITH placed AS (
    SELECT keyword, unnest(['city', 'region', 'area']) AS resolution,
        unnest([geocode || '/' || city, geocode, area]) AS place
    FROM {{distinct_searches}}
    JOIN places USING (geo, geocode)
    WHERE geo = 'AR' AND category = 396 AND search_day BETWEEN '2023-07-31' AND '2023-08-31'
), shares AS (
    SELECT resolution, place, keyword, count(*) AS search_count,
        count(*) / sum(count(*)) OVER (PARTITION BY resolution, place) AS share
    FROM placed
    WHERE place IS NOT NULL
    GROUP BY resolution, place, keyword
)
SELECT resolution, place, keyword, search_count, {{peak_score}} AS score
FROM (SELECT *, max(share) OVER (PARTITION BY resolution, keyword) AS peak FROM shares)
WHERE keyword IN {{tracked_keywords}}
