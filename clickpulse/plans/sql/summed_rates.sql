-- Sent and processed events per second per pipeline and tick.
SELECT pipeline_id, tick_ms,
       sum(rate) FILTER (WHERE metric = 'shop_events_sent_total') AS in_rate,
       sum(rate) FILTER (WHERE metric = 'shop_events_processed_total') AS out_rate
FROM {{counter_rates}} r
GROUP BY pipeline_id, tick_ms
