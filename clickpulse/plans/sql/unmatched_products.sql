-- Event product ids without an exact catalog match.
SELECT m.product_id, count(*) AS events
FROM {{_messages}} m
WHERE m.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = m.product_id)
GROUP BY m.product_id
