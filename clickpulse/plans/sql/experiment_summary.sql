-- Per scenario and method, the mean over runs of each run's measures.
WITH s AS ({{tick_signals}}),
per_run AS (SELECT pipeline_id, avg(p95_ms) AS p95, avg(lag) AS lag, avg(out_rate) AS throughput
            FROM s GROUP BY pipeline_id),
rec AS (SELECT pipeline_id, avg(recovery_s) AS recovery FROM {{recovery_times}} e
        WHERE end_tick_ms IS NOT NULL GROUP BY pipeline_id),
cost AS (SELECT pipeline_id, sum(replica_minutes) AS replica_minutes FROM {{replica_minutes}} m
         GROUP BY pipeline_id)
SELECT l.scenario, l.method, count(*) AS runs,
       avg(per_run.p95) AS avg_p95_ms, avg(per_run.lag) AS avg_lag,
       avg(per_run.throughput) AS avg_throughput_eps, avg(rec.recovery) AS avg_recovery_s,
       avg(cost.replica_minutes) AS avg_replica_minutes
FROM {{_run_labels}} l
LEFT JOIN per_run ON per_run.pipeline_id = l.pipeline_id
LEFT JOIN rec ON rec.pipeline_id = l.pipeline_id
LEFT JOIN cost ON cost.pipeline_id = l.pipeline_id
GROUP BY l.scenario, l.method
