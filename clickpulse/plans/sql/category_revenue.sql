-- Purchase revenue per category.
SELECT category, sum(CAST(price AS DOUBLE)) AS total_revenue
FROM {{event_enrichment}} e WHERE event_type = 'purchase' GROUP BY category
