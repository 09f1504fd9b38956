-- Cumulative delay buckets per pipeline (inclusive bounds, then +Inf).
WITH p AS (SELECT pipeline_id, processed_ms - sent_ms AS delay_ms
           FROM {{_deliveries}} d WHERE processed_ms IS NOT NULL),
bounds AS (SELECT * FROM (VALUES ('10', 10), ('50', 50), ('100', 100), ('250', 250), ('500', 500),
                                 ('1000', 1000), ('5000', 5000), ('+Inf', NULL)) b(le, bound))
SELECT p.pipeline_id, bounds.le,
       count(*) FILTER (WHERE bounds.bound IS NULL OR p.delay_ms <= bounds.bound) AS count,
       CAST(sum(p.delay_ms) AS BIGINT) AS delay_sum
FROM p CROSS JOIN bounds
GROUP BY p.pipeline_id, bounds.le
