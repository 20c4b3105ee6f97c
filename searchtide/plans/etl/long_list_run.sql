WITH scopes AS (SELECT DISTINCT geo, category, (geo, category) AS scope FROM watchlists),
listed AS (SELECT DISTINCT (geo, category) AS scope, unnest(keywords) AS keyword FROM watchlists),
buckets AS (
    SELECT *, 'date' AS dataset, (DATE '2023-07-31' + unnest(range(32))::INT)::VARCHAR AS bucket
    FROM scopes
    UNION ALL
    SELECT s.*, 'region', p.geocode FROM scopes s JOIN places p ON s.geo IS NULL OR s.geo = p.geo
), shares AS (
    SELECT scope, dataset, bucket, keyword,
        count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY scope, dataset, bucket) AS share
    FROM (
        SELECT w.scope, s.keyword, unnest(['date', 'region']) AS dataset,
            unnest([search_day::VARCHAR, geocode]) AS bucket
        FROM scopes w
        JOIN {{distinct_searches}} s
            ON (w.geo IS NULL OR w.geo = s.geo) AND (w.category IS NULL OR w.category = s.category)
        WHERE search_day BETWEEN DATE '2023-07-31' AND DATE '2023-08-31'
    )
    GROUP BY scope, dataset, bucket, keyword
), complete AS (
    SELECT *, max(share) OVER (PARTITION BY scope, dataset, keyword) AS peak
    FROM buckets
    JOIN listed USING (scope)
    LEFT JOIN shares USING (scope, dataset, bucket, keyword)
    WHERE keyword IS NOT NULL
)
SELECT geo, category, keyword, dataset, if(dataset = 'date', bucket, 'Aug') AS period_label,
    if(dataset = 'region', bucket, NULL) AS geocode, {{peak_score}} AS score
FROM complete
