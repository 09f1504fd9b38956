-- Recommendations by action per scenario and method.
SELECT l.scenario, l.method, d.action, count(*) AS ticks
FROM {{scaling_decisions}} d JOIN {{_run_labels}} l ON l.pipeline_id = d.pipeline_id
GROUP BY l.scenario, l.method, d.action
