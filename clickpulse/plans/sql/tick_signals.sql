-- Signals of each pipeline at each 30 s tick of its replica samples.
WITH b AS (SELECT pipeline_id, min(tick_ms) AS lo, max(tick_ms) AS hi
           FROM replica_samples GROUP BY pipeline_id),
t AS (SELECT pipeline_id, unnest(range(lo, hi + 1, 30000)) AS tick_ms FROM b),
lag AS ({{consumer_lag}}),
p95 AS ({{delay_p95_from_samples}}),
rates AS ({{summed_rates}})
SELECT t.pipeline_id, t.tick_ms,
       coalesce(CAST(lag.lag AS DOUBLE), 0.0) AS lag,
       CASE WHEN p95.tick_ms IS NULL THEN 0.0 ELSE p95.p95_ms END AS p95_ms,
       coalesce(rates.in_rate, 0.0) AS in_rate,
       coalesce(rates.out_rate, 0.0) AS out_rate,
       CAST(CASE WHEN coalesce(r.replicas, 0) = 0 THEN 1 ELSE r.replicas END AS INTEGER) AS replicas,
       r.tick_ms IS NOT NULL AS present
FROM t
LEFT JOIN lag ON lag.pipeline_id = t.pipeline_id AND lag.tick_ms = t.tick_ms
LEFT JOIN p95 ON p95.pipeline_id = t.pipeline_id AND p95.tick_ms = t.tick_ms
LEFT JOIN rates ON rates.pipeline_id = t.pipeline_id AND rates.tick_ms = t.tick_ms
LEFT JOIN replica_samples r ON r.pipeline_id = t.pipeline_id AND r.tick_ms = t.tick_ms
