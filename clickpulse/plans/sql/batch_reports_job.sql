-- The four lake reports as one long table.
WITH e AS ({{event_enrichment}})
SELECT 'event_counts' AS report, event_type AS label, NULL::TIMESTAMP AS window_start,
       NULL::TIMESTAMP AS window_end, CAST(count(*) AS DOUBLE) AS value
FROM e GROUP BY event_type
UNION ALL
SELECT 'category_counts', category, NULL, NULL, CAST(count(*) AS DOUBLE) FROM e GROUP BY category
UNION ALL
SELECT 'revenue', category, NULL, NULL, sum(CAST(price AS DOUBLE))
FROM e WHERE event_type = 'purchase' GROUP BY category
UNION ALL
SELECT 'time_analysis', NULL, time_bucket(INTERVAL 10 MINUTE, event_ts),
       time_bucket(INTERVAL 10 MINUTE, event_ts) + INTERVAL 10 MINUTE, CAST(count(*) AS DOUBLE)
FROM e WHERE event_ts IS NOT NULL GROUP BY 3, 4
