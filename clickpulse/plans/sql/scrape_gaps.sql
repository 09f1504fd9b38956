-- Consecutive samples of a series more than 10 seconds apart.
WITH s AS (
  SELECT metric, pipeline_id, instance, le, ts,
         lag(ts) OVER (PARTITION BY metric, pipeline_id, instance, le ORDER BY ts) AS prev_ts
  FROM metric_samples),
g AS (SELECT *, (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gap_s FROM s WHERE prev_ts IS NOT NULL)
SELECT metric, pipeline_id, instance, le, prev_ts AS gap_start_ts, ts AS gap_end_ts,
       CAST(round(gap_s / 5) AS BIGINT) - 1 AS missed
FROM g WHERE gap_s > 10
