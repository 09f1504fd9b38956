-- Purchase revenue under strict versus lenient price typing, per category.
WITH s AS (SELECT partition_id, msg_offset, product_id, CAST(price AS DOUBLE) AS strict_price
           FROM {{_messages}} m WHERE event_type = 'purchase'),
l AS (SELECT partition_id, msg_offset, price AS lenient_price FROM {{_lenient}} x WHERE reason IS NULL),
c AS (SELECT p.category, s.strict_price, l.lenient_price
      FROM s LEFT JOIN l USING (partition_id, msg_offset)
      LEFT JOIN products p ON p.product_id = s.product_id)
SELECT category,
       coalesce(sum(strict_price), 0.0) AS strict_revenue,
       coalesce(sum(lenient_price), 0.0) AS lenient_revenue,
       coalesce(sum(lenient_price), 0.0) - coalesce(sum(strict_price), 0.0) AS gap,
       count(*) FILTER (WHERE strict_price IS DISTINCT FROM lenient_price) AS rows_differing
FROM c GROUP BY category
