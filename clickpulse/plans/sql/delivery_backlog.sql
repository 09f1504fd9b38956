-- Successful sends not yet consumed at each tick (brute force).
SELECT t.pipeline_id, t.tick_ms,
       count(d.event_id) FILTER (WHERE d.send_ok AND d.sent_ms <= t.tick_ms
                                 AND (d.processed_ms IS NULL OR d.processed_ms > t.tick_ms)) AS backlog
FROM {{_delivery_ticks}} t
LEFT JOIN {{_deliveries}} d ON d.pipeline_id = t.pipeline_id
GROUP BY t.pipeline_id, t.tick_ms
