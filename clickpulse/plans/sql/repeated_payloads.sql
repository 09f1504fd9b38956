-- Payload bytes found in two or more distinct messages.
WITH m AS (
  SELECT DISTINCT partition_id, msg_offset, kafka_ts, value
  FROM event_messages WHERE value IS NOT NULL)
SELECT decode(value) AS value_text, count(*) AS copies,
       min(kafka_ts) AS first_kafka_ts, max(kafka_ts) AS last_kafka_ts
FROM m GROUP BY value HAVING count(*) >= 2
