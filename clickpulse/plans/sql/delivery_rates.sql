-- Trailing one-minute rates at each tick (brute force).
SELECT t.pipeline_id, t.tick_ms,
       count(d.event_id) FILTER (WHERE d.sent_ms > t.tick_ms - 60000 AND d.sent_ms <= t.tick_ms) / 60.0 AS in_rate,
       count(d.event_id) FILTER (WHERE d.sent_ms > t.tick_ms - 60000 AND d.sent_ms <= t.tick_ms
                                 AND NOT d.send_ok) / 60.0 AS failed_rate,
       count(d.event_id) FILTER (WHERE d.processed_ms > t.tick_ms - 60000
                                 AND d.processed_ms <= t.tick_ms) / 60.0 AS out_rate
FROM {{_delivery_ticks}} t
LEFT JOIN {{_deliveries}} d ON d.pipeline_id = t.pipeline_id
GROUP BY t.pipeline_id, t.tick_ms
