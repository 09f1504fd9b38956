-- Messages the lenient consumer accepts.
SELECT partition_id, msg_offset, user_id, event_type, product_id, "timestamp", price
FROM {{_lenient}} l WHERE reason IS NULL
