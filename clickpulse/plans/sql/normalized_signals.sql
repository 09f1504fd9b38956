-- Lag, P95 and replicas over their targets (250 messages, 1200 ms, 15 replicas).
SELECT pipeline_id, tick_ms, lag / 250.0 AS lag_norm, p95_ms / 1200.0 AS delay_norm,
       replicas / 15.0 AS cost_norm
FROM {{tick_signals}} x
