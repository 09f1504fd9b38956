-- One strictly typed event row per element of each JSON-array file.
WITH v AS (SELECT *, coalesce(json_valid(body), false) AS ok FROM upload_files),
a AS (SELECT file_id, CASE WHEN ok THEN body ELSE '[]' END AS jb,
             ok AND json_type(CASE WHEN ok THEN body ELSE '[]' END) = 'ARRAY' AS is_array FROM v),
e AS (SELECT file_id, CASE WHEN is_array THEN jb ELSE '[]' END AS arr FROM a),
x AS (SELECT file_id, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS pos, arr FROM e),
el AS (SELECT file_id, pos, json_extract(arr, '$[' || pos || ']') AS el FROM x),
o AS (SELECT file_id, pos, CASE WHEN json_type(el) = 'OBJECT' THEN el ELSE '{}' END AS jt FROM el),
f AS (SELECT file_id, CAST(pos AS INTEGER) AS pos,
             json_extract_string(jt, '$.user_id') AS user_id,
             json_extract_string(jt, '$.event_type') AS event_type,
             json_extract_string(jt, '$.product_id') AS product_id,
             json_extract_string(jt, '$.timestamp') AS ts,
             CASE WHEN json_type(jt, '$.price') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract_string(jt, '$.price') AS BIGINT) BETWEEN -2147483648 AND 2147483647
                  THEN TRY_CAST(json_extract_string(jt, '$.price') AS INTEGER) END AS price
      FROM o)
SELECT file_id, pos, user_id, event_type, product_id,
       CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
            THEN make_timestamp(epoch_ms(TRY_CAST(
                   CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$') THEN ts ELSE ts || 'Z' END
                   AS TIMESTAMPTZ)) * 1000) END AS event_ts,
       price
FROM f
