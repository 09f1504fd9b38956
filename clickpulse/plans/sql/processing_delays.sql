-- Delay of each consumed event.
SELECT event_id, pipeline_id, sent_ms, processed_ms, processed_ms - sent_ms AS delay_ms
FROM {{_deliveries}} d
WHERE processed_ms IS NOT NULL
