-- Five-minute histogram P95 per pipeline and tick from the delivery log (brute force).
WITH p AS (SELECT event_id, pipeline_id, processed_ms, processed_ms - sent_ms AS delay_ms
           FROM {{_deliveries}} d WHERE processed_ms IS NOT NULL),
w AS (
  SELECT t.pipeline_id, t.tick_ms, count(p.event_id) AS total,
         count(p.event_id) FILTER (WHERE p.delay_ms <= 10) AS c10,
         count(p.event_id) FILTER (WHERE p.delay_ms <= 50) AS c50,
         count(p.event_id) FILTER (WHERE p.delay_ms <= 100) AS c100,
         count(p.event_id) FILTER (WHERE p.delay_ms <= 250) AS c250,
         count(p.event_id) FILTER (WHERE p.delay_ms <= 500) AS c500,
         count(p.event_id) FILTER (WHERE p.delay_ms <= 1000) AS c1000,
         count(p.event_id) FILTER (WHERE p.delay_ms <= 5000) AS c5000
  FROM {{_delivery_ticks}} t
  LEFT JOIN p ON p.pipeline_id = t.pipeline_id
             AND p.processed_ms > t.tick_ms - 300000 AND p.processed_ms <= t.tick_ms
  GROUP BY t.pipeline_id, t.tick_ms)
SELECT pipeline_id, tick_ms, total AS events,
       CASE WHEN total = 0 THEN NULL
            WHEN c10 >= 0.95 * total THEN 0 + (10 - 0) * (0.95 * total - 0) / (c10 - 0)
            WHEN c50 >= 0.95 * total THEN 10 + (50 - 10) * (0.95 * total - c10) / (c50 - c10)
            WHEN c100 >= 0.95 * total THEN 50 + (100 - 50) * (0.95 * total - c50) / (c100 - c50)
            WHEN c250 >= 0.95 * total THEN 100 + (250 - 100) * (0.95 * total - c100) / (c250 - c100)
            WHEN c500 >= 0.95 * total THEN 250 + (500 - 250) * (0.95 * total - c250) / (c500 - c250)
            WHEN c1000 >= 0.95 * total THEN 500 + (1000 - 500) * (0.95 * total - c500) / (c1000 - c500)
            WHEN c5000 >= 0.95 * total THEN 1000 + (5000 - 1000) * (0.95 * total - c1000) / (c5000 - c1000)
            ELSE 5000 END AS p95_ms
FROM w
