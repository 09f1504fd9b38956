-- Building block: distinct messages with their text, strictly typed fields
-- and event time. A payload that is not a JSON object gives NULL fields; a
-- string field takes a JSON number's text; price must be a JSON integer
-- within 32 bits; the event time must be ISO-8601 with a 'T'.
WITH m AS (
  SELECT DISTINCT partition_id, msg_offset, kafka_ts, decode(value) AS t FROM event_messages),
v AS (
  SELECT *, coalesce(json_valid(t), false) AS ok FROM m),
j AS (
  -- Non-objects are replaced by an empty object so that field extraction
  -- never sees invalid JSON.
  SELECT *, CASE WHEN ok THEN json_type(CASE WHEN ok THEN t ELSE '{}' END) = 'OBJECT' ELSE false END AS obj
  FROM v),
o AS (
  SELECT *, CASE WHEN obj THEN t ELSE '{}' END AS jt FROM j),
f AS (
  SELECT partition_id, msg_offset, kafka_ts, t AS value_text,
         json_extract_string(jt, '$.user_id') AS user_id,
         json_extract_string(jt, '$.event_type') AS event_type,
         json_extract_string(jt, '$.product_id') AS product_id,
         json_extract_string(jt, '$.timestamp') AS "timestamp",
         CASE WHEN json_type(jt, '$.price') IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract_string(jt, '$.price') AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN TRY_CAST(json_extract_string(jt, '$.price') AS INTEGER) END AS price
  FROM o)
SELECT *,
       CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
            THEN make_timestamp(epoch_ms(TRY_CAST(
                   CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                        ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)) * 1000) END AS event_ts
FROM f
