-- Rows the lenient consumer inserts into the event store.
SELECT partition_id, msg_offset, user_id, event_type, product_id, "timestamp", price
FROM {{accepted_events}} a
