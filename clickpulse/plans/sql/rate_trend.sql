-- Relative change of the input rate since the previous tick.
WITH s AS (SELECT pipeline_id, tick_ms, in_rate,
                  coalesce(lag(in_rate) OVER (PARTITION BY pipeline_id ORDER BY tick_ms), 0.0) AS prev_rate
           FROM {{tick_signals}} x)
SELECT pipeline_id, tick_ms, in_rate, prev_rate,
       (in_rate - prev_rate) / greatest(prev_rate, 0.1) AS trend
FROM s
