-- Building block: scenario and method of each pipeline.
SELECT pipeline_id, min(scenario) AS scenario, min(method) AS method
FROM replica_samples GROUP BY pipeline_id
