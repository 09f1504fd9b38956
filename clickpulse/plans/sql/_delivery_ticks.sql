-- Building block: the tick grid of each pipeline of the delivery log.
WITH b AS (
  SELECT pipeline_id,
         CAST(ceil(min(sent_ms) / 30000.0) * 30000 AS BIGINT) AS lo,
         CAST(ceil(greatest(max(sent_ms), max(processed_ms)) / 30000.0) * 30000 AS BIGINT) AS hi
  FROM delivery_log GROUP BY pipeline_id)
SELECT pipeline_id, unnest(range(lo, hi + 1, 30000)) AS tick_ms FROM b
