-- Complete 10-second window counts by event type and category.
SELECT struct_pack("start" := time_bucket(INTERVAL 10 SECOND, event_ts),
                   "end" := time_bucket(INTERVAL 10 SECOND, event_ts) + INTERVAL 10 SECOND) AS "window",
       event_type, category, count(*) AS count
FROM {{event_enrichment}} e WHERE event_ts IS NOT NULL
GROUP BY 1, 2, 3
