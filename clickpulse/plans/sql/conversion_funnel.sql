-- Views, carts and purchases per category with step rates.
WITH f AS (
  SELECT category,
         count(*) FILTER (WHERE event_type = 'view_product') AS views,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM {{event_enrichment}} e GROUP BY category)
SELECT category, views, carts, purchases,
       carts / nullif(views, 0) AS cart_rate,
       purchases / nullif(carts, 0) AS purchase_rate
FROM f
