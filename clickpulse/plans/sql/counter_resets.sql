-- Series whose value fell below the previous sample.
WITH s AS (
  SELECT metric, pipeline_id, instance, le, ts, value,
         lag(value) OVER (PARTITION BY metric, pipeline_id, instance, le ORDER BY ts) AS prev
  FROM metric_samples)
SELECT metric, pipeline_id, instance, le, count(*) AS resets, min(ts) AS first_reset_ts
FROM s WHERE value < prev
GROUP BY metric, pipeline_id, instance, le
