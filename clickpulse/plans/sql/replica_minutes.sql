-- Replica cost per experiment run.
SELECT pipeline_id, scenario, method, run, count(*) AS samples,
       sum(replicas) * 30 / 60.0 AS replica_minutes
FROM replica_samples
GROUP BY pipeline_id, scenario, method, run
