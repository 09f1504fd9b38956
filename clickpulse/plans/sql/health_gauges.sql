-- The six health gauges of each decision tick as metric-sample rows.
WITH a AS ({{autoscaler_job}}),
g AS (
  SELECT 'risk_score' AS metric, pipeline_id, tick_ms, risk AS value FROM a
  UNION ALL SELECT 'desired_replicas', pipeline_id, tick_ms, CAST(desired AS DOUBLE) FROM a
  UNION ALL SELECT 'lag_value', pipeline_id, tick_ms, lag FROM a
  UNION ALL SELECT 'p95_delay_ms', pipeline_id, tick_ms, p95_ms FROM a
  UNION ALL SELECT 'input_rate_eps', pipeline_id, tick_ms, in_rate FROM a
  UNION ALL SELECT 'processed_rate_eps', pipeline_id, tick_ms, out_rate FROM a)
SELECT metric, pipeline_id, CAST(NULL AS VARCHAR) AS instance, CAST(NULL AS VARCHAR) AS le,
       make_timestamp(tick_ms * 1000) AS ts, value
FROM g WHERE value IS NOT NULL
