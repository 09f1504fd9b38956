-- Lenient typing of each distinct message that is a JSON object.
SELECT partition_id, msg_offset, user_id, event_type, product_id, "timestamp", price, price_ok
FROM {{_lenient}} l WHERE is_object
