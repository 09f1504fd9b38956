-- Trailing per-second rate of every counter series at each tick (brute force).
WITH s AS (
  SELECT metric, pipeline_id, instance, le, ts, value,
         lag(value) OVER (PARTITION BY metric, pipeline_id, instance, le ORDER BY ts) AS prev
  FROM metric_samples),
d AS (
  SELECT metric, pipeline_id, instance, le, epoch_us(ts) AS us,
         CASE WHEN value < prev THEN value ELSE value - prev END AS delta,
         CASE WHEN ends_with(metric, '_total') THEN 60000
              WHEN starts_with(metric, 'shop_processing_delay_ms_') THEN 300000 END AS rng
  FROM s WHERE prev IS NOT NULL),
p AS (
  SELECT pipeline_id,
         CAST(ceil(min(epoch_us(ts)) / 30000000.0) * 30000 AS BIGINT) AS lo,
         CAST(ceil(max(epoch_us(ts)) / 30000000.0) * 30000 AS BIGINT) AS hi
  FROM metric_samples GROUP BY pipeline_id),
t AS (SELECT pipeline_id, unnest(range(lo, hi + 1, 30000)) AS tick_ms FROM p)
SELECT d.metric, d.pipeline_id, d.instance, d.le, t.tick_ms, sum(d.delta) / (d.rng / 1000.0) AS rate
FROM t JOIN d ON d.pipeline_id = t.pipeline_id
             AND d.us > (t.tick_ms - d.rng) * 1000 AND d.us <= t.tick_ms * 1000
WHERE d.rng IS NOT NULL
GROUP BY d.metric, d.pipeline_id, d.instance, d.le, t.tick_ms, d.rng
