-- Samples of the delay histogram's +Inf bucket.
SELECT metric, pipeline_id, instance, le, ts, value
FROM metric_samples
WHERE metric = 'shop_processing_delay_ms_bucket' AND le = '+Inf'
