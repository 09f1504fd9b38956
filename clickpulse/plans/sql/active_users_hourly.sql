-- Distinct users and events per hour of event time.
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_ts) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT user_id) AS users, count(*) AS events
FROM {{event_enrichment}} e WHERE event_ts IS NOT NULL
GROUP BY 1, 2
