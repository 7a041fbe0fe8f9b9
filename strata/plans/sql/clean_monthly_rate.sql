-- Annual mean of catalogued monthly unemployment rates.
WITH d AS (SELECT * FROM series_docs QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY landed_at) = 1),
j AS (SELECT doc_id, country_code, fetched_at, body::JSON AS b FROM d
      WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
s AS (SELECT doc_id, country_code, fetched_at, b,
             unnest(generate_series(0, coalesce(json_array_length(b, '$.Results.series'), 0)::BIGINT - 1)) AS series_pos FROM j),
s2 AS (SELECT doc_id, country_code, fetched_at, series_pos,
              json_extract(b, '$.Results.series[' || series_pos || ']') AS s FROM s),
o AS (SELECT doc_id, country_code, fetched_at, series_pos, s,
             unnest(generate_series(0, coalesce(json_array_length(s, '$.data'), 0)::BIGINT - 1)) AS obs_pos FROM s2),
o2 AS (SELECT doc_id, country_code, fetched_at, series_pos::INTEGER AS series_pos, obs_pos::INTEGER AS obs_pos,
              json_extract_string(s, '$.seriesID') AS series_id,
              json_extract(s, '$.data[' || obs_pos || ']') AS ob FROM o),
f AS (SELECT doc_id, country_code, fetched_at, series_pos, obs_pos, series_id,
             try_cast(trim(json_extract_string(ob, '$.year')) AS INTEGER) AS year,
             json_extract_string(ob, '$.period') AS period, json_extract_string(ob, '$.periodName') AS period_name,
             CASE WHEN regexp_full_match(trim(json_extract_string(ob, '$.value')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                  THEN trim(json_extract_string(ob, '$.value'))::DOUBLE END AS value
      FROM o2),
m AS (SELECT *, CASE WHEN regexp_full_match(period, 'M(0[1-9]|1[0-2])') THEN substr(period, 2, 2)::INTEGER END AS month
      FROM f WHERE year BETWEEN 2010 AND 2024),
r AS (SELECT * FROM m WHERE month IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY series_id, year, month ORDER BY fetched_at DESC, doc_id DESC, series_pos, obs_pos) = 1),
c AS (SELECT r.year, r.value, k.country_code AS cc FROM r JOIN series_catalog k ON k.series_id = r.series_id
      WHERE k.measure = 'unemployment_rate')
SELECT cc AS country_code, year, avg(value) AS unemployment_rate FROM c GROUP BY cc, year
