-- Adds to the cart that no later (or simultaneous) purchase of the product by the same user settles.
WITH e AS (
  SELECT * FROM {{_messages}} m
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL),
a AS (
  SELECT * FROM e WHERE event_type = 'add_to_cart' AND NOT EXISTS (
    SELECT 1 FROM e p WHERE p.event_type = 'purchase' AND p.user_id = e.user_id
      AND p.product_id = e.product_id AND p.event_ts >= e.event_ts)),
l AS (
  SELECT *, max(event_ts) OVER (PARTITION BY user_id, product_id) AS last_added_ts FROM a)
SELECT user_id, product_id, last_added_ts, count(*) AS adds,
       max(price) FILTER (event_ts = last_added_ts) AS price
FROM l GROUP BY user_id, product_id, last_added_ts
