-- Strictly typed events left-joined to the catalog on exact product id.
SELECT m.partition_id, m.msg_offset, m.product_id, m.user_id, m.event_type, m.event_ts, m.price,
       p.category
FROM {{_messages}} m LEFT JOIN products p ON p.product_id = m.product_id
