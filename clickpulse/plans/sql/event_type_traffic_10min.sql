-- Enriched events per 10-minute window and event type.
SELECT time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_ts) + INTERVAL 10 MINUTE AS window_end,
       event_type, count(*) AS count
FROM {{event_enrichment}} e WHERE event_ts IS NOT NULL GROUP BY 1, 2, 3
