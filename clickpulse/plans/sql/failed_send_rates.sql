-- Failed sends and their share per pipeline.
SELECT pipeline_id,
       count(*) AS sent,
       count(*) FILTER (WHERE NOT send_ok) AS failed,
       count(*) FILTER (WHERE send_ok AND processed_ms IS NULL) AS never_processed,
       count(*) FILTER (WHERE NOT send_ok) / count(*) AS failed_share
FROM {{_deliveries}} d
GROUP BY pipeline_id
