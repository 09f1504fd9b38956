-- Each uploaded file classified, with its element count and the upload it repeats.
WITH v AS (SELECT *, coalesce(json_valid(body), false) AS ok FROM upload_files),
k AS (SELECT *, CASE WHEN ok THEN json_type(CASE WHEN ok THEN body ELSE '[]' END) END AS kind,
             CASE WHEN ok THEN CASE WHEN ok THEN body ELSE '[]' END END AS jb FROM v),
s AS (SELECT *, CASE WHEN NOT ok THEN 'invalid_json'
                     WHEN kind <> 'ARRAY' THEN 'not_array'
                     WHEN json_array_length(CASE WHEN kind = 'ARRAY' THEN jb ELSE '[]' END) = 0 THEN 'empty'
                     ELSE 'ok' END AS status
      FROM k)
SELECT u.file_id, u.path, u.status,
       CAST(CASE WHEN u.status = 'ok' THEN json_array_length(CASE WHEN u.status = 'ok' THEN u.jb ELSE '[]' END)
                 ELSE 0 END AS INTEGER) AS elements,
       (SELECT min(o.file_id) FROM upload_files o
         WHERE o.path = u.path AND o.body = u.body AND o.uploaded_at < u.uploaded_at
           AND o.file_id <> u.file_id) AS repeat_of
FROM s u
