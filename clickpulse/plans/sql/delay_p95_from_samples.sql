-- Five-minute histogram P95 per pipeline and tick from the scraped buckets.
WITH b AS (
  SELECT pipeline_id, tick_ms,
         CASE WHEN le = '+Inf' THEN 'inf'::DOUBLE ELSE TRY_CAST(le AS DOUBLE) END AS le_num,
         sum(rate) AS c
  FROM {{counter_rates}} r
  WHERE metric = 'shop_processing_delay_ms_bucket'
  GROUP BY pipeline_id, tick_ms, le),
m AS (
  SELECT *, max(c) OVER (PARTITION BY pipeline_id, tick_ms ORDER BY le_num
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cm
  FROM b),
m2 AS (
  SELECT *,
         lag(le_num) OVER (PARTITION BY pipeline_id, tick_ms ORDER BY le_num) AS prev_le,
         lag(cm) OVER (PARTITION BY pipeline_id, tick_ms ORDER BY le_num) AS prev_c,
         max(CASE WHEN le_num = 'inf'::DOUBLE THEN cm END) OVER (PARTITION BY pipeline_id, tick_ms) AS total,
         max(CASE WHEN le_num <> 'inf'::DOUBLE THEN le_num END) OVER (PARTITION BY pipeline_id, tick_ms) AS top
  FROM m),
hit AS (
  SELECT pipeline_id, tick_ms,
         arg_min(struct_pack(le_num := le_num, cm := cm, prev_le := prev_le, prev_c := prev_c), le_num)
           FILTER (WHERE cm >= 0.95 * total) AS h,
         max(total) AS total, max(top) AS top
  FROM m2 GROUP BY pipeline_id, tick_ms)
SELECT pipeline_id, tick_ms,
       CASE WHEN total IS NULL OR total = 0 THEN NULL
            WHEN h.le_num = 'inf'::DOUBLE THEN top
            ELSE coalesce(h.prev_le, 0) + (h.le_num - coalesce(h.prev_le, 0))
                 * (0.95 * total - coalesce(h.prev_c, 0)) / (h.cm - coalesce(h.prev_c, 0)) END AS p95_ms
FROM hit
