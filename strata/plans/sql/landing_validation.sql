-- Landed documents that cannot be used, with the first failing reason.
WITH cd AS (SELECT * FROM cube_docs QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY landed_at) = 1),
c AS (SELECT doc_id, country_code, body,
             CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS b
      FROM cd),
cc AS (SELECT doc_id, country_code, body, b,
              json_type(b, '$.id') AS id_t, json_type(b, '$.size') AS size_t, json_type(b, '$.dimension') AS dim_t,
              json_type(b, '$.value') AS value_t,
              json_extract_string(b, '$.id[*]') AS ids, json_keys(b, '$.dimension') AS dim_keys,
              json_extract(b, '$.size[*]') AS sizes FROM c),
cr AS (SELECT 'cube_docs' AS source_table, doc_id, country_code,
              CASE WHEN body IS NULL THEN 'null_body'
                   WHEN b IS NULL THEN 'invalid_json'
                   WHEN id_t IS DISTINCT FROM 'ARRAY' OR size_t IS DISTINCT FROM 'ARRAY' OR dim_t IS DISTINCT FROM 'OBJECT'
                        OR value_t IS NULL OR value_t NOT IN ('ARRAY', 'OBJECT')
                        OR len(ids) <> len(sizes) OR NOT list_has_all(dim_keys, ids) THEN 'not_dataset'
                   WHEN value_t = 'ARRAY' AND json_array_length(b, '$.value') <>
                        list_reduce(list_prepend(1::BIGINT, [x::BIGINT FOR x IN sizes]), lambda a, x: a * x) THEN 'size_mismatch'
              END AS reason FROM cc),
sd AS (SELECT * FROM series_docs QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY landed_at) = 1),
s AS (SELECT doc_id, country_code, body,
             CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS b
      FROM sd),
sr AS (SELECT 'series_docs' AS source_table, doc_id, country_code,
              CASE WHEN body IS NULL THEN 'null_body' WHEN b IS NULL THEN 'invalid_json'
                   WHEN json_extract_string(b, '$.status') IS DISTINCT FROM 'REQUEST_SUCCEEDED' THEN 'failed_status' END AS reason
       FROM s)
SELECT * FROM cr WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM sr WHERE reason IS NOT NULL
