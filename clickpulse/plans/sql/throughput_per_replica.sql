-- Processed rate per replica at each tick.
SELECT pipeline_id, tick_ms, out_rate, replicas, out_rate / replicas AS per_replica
FROM {{tick_signals}} x
