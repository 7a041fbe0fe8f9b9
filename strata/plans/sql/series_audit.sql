-- Status of each landed bundle and per series its observation and missing-value counts.
WITH d AS (SELECT * FROM series_docs QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY landed_at) = 1),
j AS (SELECT doc_id, country_code,
             CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS b
      FROM d),
k AS (SELECT doc_id, country_code, b, json_extract_string(b, '$.status') AS status,
             json_extract_string(b, '$.message[*]') AS msgs,
             coalesce(json_array_length(b, '$.Results.series'), 0)::BIGINT AS n_series FROM j),
s AS (SELECT doc_id, country_code, b, status, msgs,
             unnest(CASE WHEN n_series > 0 THEN generate_series(0, n_series - 1) ELSE [NULL::BIGINT] END) AS series_pos
      FROM k),
t AS (SELECT *, json_extract(b, '$.Results.series[' || series_pos || ']') AS s FROM s)
SELECT doc_id, country_code, status, coalesce(status = 'REQUEST_SUCCEEDED', false) AS succeeded,
       CASE WHEN len(msgs) > 0 THEN array_to_string(msgs, ' | ') END AS message,
       series_pos::INTEGER AS series_pos, json_extract_string(s, '$.seriesID') AS series_id,
       CASE WHEN series_pos IS NOT NULL THEN coalesce(json_array_length(s, '$.data'), 0)::INTEGER END AS n_obs,
       CASE WHEN series_pos IS NOT NULL THEN len(list_filter(coalesce(json_extract_string(s, '$.data[*].value'), []),
            lambda v: v IS NULL OR NOT regexp_full_match(trim(v), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')))::INTEGER END AS n_missing
FROM t
