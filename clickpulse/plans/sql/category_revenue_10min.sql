-- Purchases and revenue per 10-minute window and category.
SELECT time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_ts) + INTERVAL 10 MINUTE AS window_end,
       category, count(*) AS purchases, sum(CAST(price AS DOUBLE)) AS total_revenue
FROM {{event_enrichment}} e
WHERE event_ts IS NOT NULL AND event_type = 'purchase'
GROUP BY 1, 2, 3
