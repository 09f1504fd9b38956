-- Window counts whose window ended at or before the watermark after one batch.
WITH e AS ({{event_enrichment}}),
mark AS (SELECT max(event_ts) - INTERVAL 60 SECOND AS wm FROM e)
SELECT struct_pack("start" := time_bucket(INTERVAL 10 SECOND, event_ts),
                   "end" := time_bucket(INTERVAL 10 SECOND, event_ts) + INTERVAL 10 SECOND) AS "window",
       event_type, category, count(*) AS count
FROM e, mark
WHERE event_ts IS NOT NULL
  AND time_bucket(INTERVAL 10 SECOND, event_ts) + INTERVAL 10 SECOND <= mark.wm
GROUP BY 1, 2, 3
