-- Ten products with the most purchase revenue per category.
WITH r AS (
  SELECT category, product_id, count(*) AS purchases,
         coalesce(sum(CAST(price AS DOUBLE)), 0.0) AS revenue
  FROM {{event_enrichment}} e
  WHERE event_type = 'purchase' AND product_id IS NOT NULL
  GROUP BY category, product_id),
k AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rank FROM r)
SELECT category, rank, product_id, purchases, revenue FROM k WHERE rank <= 10
