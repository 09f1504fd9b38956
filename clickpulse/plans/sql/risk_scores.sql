-- SLA risk per pipeline and tick with the default weights.
WITH s AS (SELECT *, coalesce(lag(in_rate) OVER (PARTITION BY pipeline_id ORDER BY tick_ms), 0.0) AS prev_rate
           FROM {{tick_signals}} x),
t AS (SELECT *, (in_rate - prev_rate) / greatest(prev_rate, 0.1) AS trend FROM s)
SELECT pipeline_id, tick_ms, lag, p95_ms, in_rate, out_rate, replicas, trend,
       0.45 * (lag / 250.0) + 0.35 * (p95_ms / 1200.0) + 0.25 * greatest(trend, 0.0)
         - 0.2 * (replicas / 15.0) AS risk
FROM t
