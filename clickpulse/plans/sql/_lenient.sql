-- Building block: distinct messages typed the lenient way, with the first
-- reject reason. Price: any JSON number, or a string holding a decimal
-- number; timestamp: the text of a JSON string, read as ISO-8601 with 'T'.
WITH m AS (
  SELECT DISTINCT partition_id, msg_offset, decode(value) AS t FROM event_messages),
v AS (SELECT *, coalesce(json_valid(t), false) AS ok FROM m),
j AS (SELECT *, CASE WHEN ok THEN json_type(CASE WHEN ok THEN t ELSE '{}' END) = 'OBJECT' ELSE false END AS obj
      FROM v),
o AS (SELECT *, CASE WHEN obj THEN t ELSE '{}' END AS jt FROM j),
f AS (
  SELECT partition_id, msg_offset, t AS value_text, obj AS is_object,
         json_extract_string(jt, '$.user_id') AS user_id,
         json_extract_string(jt, '$.event_type') AS event_type,
         json_extract_string(jt, '$.product_id') AS product_id,
         CASE WHEN json_type(jt, '$.timestamp') = 'VARCHAR'
              THEN json_extract_string(jt, '$.timestamp') END AS "timestamp",
         json_type(jt, '$.price') AS ptype,
         json_extract_string(jt, '$.price') AS ptext
  FROM o),
p AS (
  SELECT *,
         CASE WHEN ptype IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(ptext AS DOUBLE)
              WHEN ptype = 'VARCHAR' AND regexp_matches(ptext, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
              THEN TRY_CAST(trim(ptext) AS DOUBLE) END AS price
  FROM f),
q AS (
  SELECT *, (ptype IS NULL OR ptype = 'NULL' OR price IS NOT NULL) AS price_ok,
         CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
              THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                                 ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS event_ts
  FROM p)
SELECT *,
       CASE WHEN NOT is_object THEN 'malformed_json'
            WHEN event_ts IS NULL THEN 'bad_timestamp'
            WHEN NOT price_ok THEN 'bad_price' END AS reason
FROM q
