-- Each distinct message typed the strict way.
SELECT partition_id, msg_offset, user_id, event_type, product_id, "timestamp", price
FROM {{_messages}} m
