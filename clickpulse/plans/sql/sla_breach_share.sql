-- Share of ticks above the 1200 ms SLA per scenario and method.
SELECT l.scenario, l.method, count(*) AS ticks,
       count(*) FILTER (WHERE s.p95_ms > 1200) AS breaches,
       count(*) FILTER (WHERE s.p95_ms > 1200) / count(*) AS breach_share
FROM {{tick_signals}} s JOIN {{_run_labels}} l ON l.pipeline_id = s.pipeline_id
WHERE s.p95_ms IS NOT NULL
GROUP BY l.scenario, l.method
