-- Messages more than 60 s behind the latest event time seen before them.
WITH m AS (
  SELECT partition_id, msg_offset, event_ts,
         max(event_ts) OVER (ORDER BY kafka_ts, partition_id, msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM {{_messages}} x WHERE event_ts IS NOT NULL)
SELECT partition_id, msg_offset, event_ts, max_seen,
       epoch_ms(max_seen) - epoch_ms(event_ts) AS behind_ms
FROM m WHERE event_ts < max_seen - INTERVAL 60 SECOND
