-- Cumulative sent, failed and consumed events at each tick (brute force).
SELECT t.pipeline_id, t.tick_ms,
       count(d.event_id) FILTER (WHERE d.sent_ms <= t.tick_ms) AS sent,
       count(d.event_id) FILTER (WHERE d.sent_ms <= t.tick_ms AND NOT d.send_ok) AS failed,
       count(d.event_id) FILTER (WHERE d.processed_ms <= t.tick_ms) AS processed
FROM {{_delivery_ticks}} t
LEFT JOIN {{_deliveries}} d ON d.pipeline_id = t.pipeline_id
GROUP BY t.pipeline_id, t.tick_ms
