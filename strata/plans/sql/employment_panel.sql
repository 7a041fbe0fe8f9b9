-- Annual employment panel: cube areas from the total-row share, series areas from external totals.
WITH d AS (SELECT * FROM cube_docs QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY landed_at) = 1),
c AS (SELECT doc_id, country_code, table_code, fetched_at, body::JSON AS b FROM d
      WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
v AS (SELECT *, json_extract_string(b, '$.id[*]') AS ids, [x::BIGINT FOR x IN json_extract(b, '$.size[*]')] AS sizes,
             json_type(b, '$.value') AS vt,
             json_transform(b, '{"dimension": "MAP(VARCHAR, JSON)"}').dimension AS dims FROM c
      WHERE json_type(b, '$.id') = 'ARRAY' AND json_type(b, '$.size') = 'ARRAY' AND json_type(b, '$.dimension') = 'OBJECT'),
u AS (SELECT *, list_reduce(list_prepend(1::BIGINT, sizes), lambda a, x: a * x) AS n FROM v
      WHERE vt IN ('ARRAY', 'OBJECT') AND len(ids) = len(sizes) AND list_has_all(map_keys(dims), ids)),
ok AS (SELECT * FROM u WHERE vt = 'OBJECT' OR json_array_length(b, '$.value') = n),
dm AS (SELECT doc_id, i, ids[i] AS dim, sizes[i] AS size,
              list_reduce(list_prepend(1::BIGINT, sizes[i + 1:]), lambda a, x: a * x) AS stride,
              dims[ids[i]] AS cat_json
       FROM (SELECT doc_id, ids, sizes, dims, unnest(generate_series(1, len(ids))) AS i FROM ok)),
dc AS (SELECT doc_id, i, dim, size, stride,
              json_type(cat_json, '$.category.index') AS it,
              json_transform(cat_json, '{"category": {"label": "MAP(VARCHAR, VARCHAR)"}}').category.label AS labels,
              cat_json FROM dm),
dcodes AS (SELECT doc_id, i, dim, size, stride, labels,
                  CASE WHEN it = 'ARRAY' THEN json_transform(cat_json, '{"category": {"index": "VARCHAR[]"}}').category.index
                       WHEN it = 'OBJECT' THEN list_transform(list_sort(list_transform(
                              map_entries(json_transform(cat_json, '{"category": {"index": "MAP(VARCHAR, BIGINT)"}}').category.index),
                              lambda e: {'p': e.value, 'c': e.key})), lambda e: e.c)
                       ELSE map_keys(labels) END AS codes
           FROM dc),
dl AS (SELECT doc_id, list(struct_pack(i := i, dim := dim, size := size, stride := stride, codes := codes, labels := labels) ORDER BY i) AS dl
       FROM dcodes GROUP BY doc_id),
cells AS (SELECT ok.doc_id, ok.country_code, ok.table_code, ok.fetched_at, ok.b, ok.vt, dl.dl,
                 unnest(generate_series(0, ok.n - 1)) AS position
          FROM ok JOIN dl ON dl.doc_id = ok.doc_id WHERE ok.n > 0),
cv AS (SELECT doc_id, country_code, table_code, fetched_at, position,
              list_transform(dl, lambda x: {'dimension': x.dim, 'code': x.codes[((position // x.stride) % x.size) + 1],
                                            'label': coalesce(x.labels[x.codes[((position // x.stride) % x.size) + 1]],
                                                              x.codes[((position // x.stride) % x.size) + 1])}) AS coords,
              b, vt
       FROM cells),
cell AS (SELECT doc_id, country_code, table_code, fetched_at, position, coords,
                CASE WHEN vt = 'ARRAY' THEN try_cast(json_extract_string(b, '$.value[' || position || ']') AS DOUBLE)
                     ELSE try_cast(json_extract_string(json_extract(b, '$.value'), '$."' || position || '"') AS DOUBLE) END AS value,
                array_to_string(list_transform(coords, lambda x: x.dimension || '=' || x.code), ';') AS cell
         FROM cv),
cats AS (SELECT dc.doc_id, ok.country_code, ok.table_code, ok.fetched_at, dc.dim AS dimension,
                (dc.i - 1)::INTEGER AS dimension_position, dc.codes, dc.labels,
                unnest(generate_series(1, len(dc.codes))) AS k
         FROM dcodes dc JOIN ok ON ok.doc_id = dc.doc_id),
cat AS (SELECT doc_id, country_code, table_code, fetched_at, dimension, dimension_position,
               codes[k] AS code, (k - 1)::INTEGER AS position, coalesce(labels[codes[k]], codes[k]) AS label FROM cats),
dims AS (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY country_code, table_code, dimension, code) AS n_docs FROM cat
         QUALIFY row_number() OVER (PARTITION BY country_code, table_code, dimension, code ORDER BY fetched_at DESC, doc_id DESC) = 1),
allc AS (SELECT *, list_filter(coords, lambda x: x.dimension = 'NACE')[1].code AS nace, list_filter(coords, lambda x: x.dimension = 'ContentsCode')[1].code AS contents, list_filter(coords, lambda x: x.dimension = 'Kjonn')[1].code AS kjonn,
              list_filter(coords, lambda x: x.dimension = 'Alder')[1].code AS alder, try_cast(list_filter(coords, lambda x: x.dimension = 'Tid')[1].code AS INTEGER) AS year FROM cell),
cur AS (SELECT * FROM allc
        QUALIFY row_number() OVER (PARTITION BY country_code, table_code, cell ORDER BY fetched_at DESC, doc_id DESC) = 1),
mc AS (SELECT country_code, arg_min(code, (position, code)) FILTER (WHERE dimension = 'ContentsCode' AND (lower(code) LIKE '%wages%' OR lower(label) LIKE '%wages%' OR lower(code) LIKE '%lonn%' OR lower(label) LIKE '%lonn%')) AS bill, arg_min(code, (position, code)) FILTER (WHERE dimension = 'ContentsCode' AND (lower(code) LIKE '%employed%' OR lower(label) LIKE '%employed%' OR lower(code) LIKE '%syssels%' OR lower(label) LIKE '%syssels%')) AS persons
       FROM dims WHERE table_code = 'WAGE' GROUP BY country_code),
nl AS (SELECT country_code, code AS industry_code, label AS industry_label FROM dims WHERE table_code = 'WAGE' AND dimension = 'NACE'),
w AS (SELECT cur.country_code, cur.nace AS industry_code, cur.year,
             max(CASE WHEN cur.contents = mc.bill THEN cur.value END) AS wage_bill,
             max(CASE WHEN cur.contents = mc.persons THEN cur.value END) AS persons
      FROM cur JOIN mc ON mc.country_code = cur.country_code
      WHERE cur.table_code = 'WAGE' AND cur.year IS NOT NULL GROUP BY 1, 2, 3),
pc AS (SELECT w.country_code, w.industry_code, nl.industry_label, w.year, w.wage_bill, w.persons,
              w.wage_bill / nullif(w.persons, 0) * 1000000.0 / 1000.0 AS wage_annual_local
       FROM w JOIN nl ON nl.country_code = w.country_code AND nl.industry_code = w.industry_code
       WHERE w.wage_bill IS NOT NULL OR w.persons IS NOT NULL),
mce AS (SELECT country_code, arg_min(code, (position, code)) FILTER (WHERE dimension = 'ContentsCode' AND (lower(code) LIKE '%employed%' OR lower(label) LIKE '%employed%' OR lower(code) LIKE '%syssels%' OR lower(label) LIKE '%syssels%')) AS persons FROM dims WHERE table_code = 'EMPL' GROUP BY country_code),
nle AS (SELECT country_code, code AS industry_code, label AS industry_label FROM dims WHERE table_code = 'EMPL' AND dimension = 'NACE'),
e AS (SELECT cur.country_code, cur.nace AS industry_code, cur.year, cur.value AS employment_thousands, nle.industry_label
      FROM cur JOIN mce ON mce.country_code = cur.country_code AND cur.contents = mce.persons
      JOIN nle ON nle.country_code = cur.country_code AND nle.industry_code = cur.nace
      WHERE cur.table_code = 'EMPL' AND cur.year IS NOT NULL),
t AS (SELECT country_code, year, max(employment_thousands) AS total_thousands FROM e
      WHERE industry_label IN (SELECT label FROM industry_labels WHERE common_name = 'Total') GROUP BY 1, 2),
sdocs AS (SELECT * FROM series_docs QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY landed_at) = 1),
j AS (SELECT doc_id, country_code, fetched_at, body::JSON AS b FROM sdocs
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
sm AS (SELECT *, CASE WHEN regexp_full_match(period, 'M(0[1-9]|1[0-2])') THEN substr(period, 2, 2)::INTEGER END AS month
       FROM f WHERE year BETWEEN 2010 AND 2024),
sr AS (SELECT * FROM sm WHERE month IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY series_id, year, month ORDER BY fetched_at DESC, doc_id DESC, series_pos, obs_pos) = 1),
scat AS (SELECT k.country_code, k.measure, sr.year, sr.value FROM sr JOIN series_catalog k ON k.series_id = sr.series_id),
sot AS (SELECT e.country_code, e.industry_code, e.year, e.employment_thousands, t.total_thousands,
       round_even(e.employment_thousands / nullif(t.total_thousands, 0) * 100.0 * 100.0, 0) / 100.0 AS employment_pct
FROM e LEFT JOIN t ON t.country_code = e.country_code AND t.year = e.year),
sotl AS (SELECT sot.*, nle.industry_label FROM sot JOIN nle ON nle.country_code = sot.country_code AND nle.industry_code = sot.industry_code),
cube_rows AS (SELECT s.country_code, s.year, s.industry_code, coalesce(l.common_name, s.industry_label) AS industry,
                     trunc(s.employment_thousands * 1000.0) AS employment_count, s.employment_pct
              FROM sotl s LEFT JOIN industry_labels l ON l.label = s.industry_label),
te AS (SELECT country_code, year, avg(value) AS employment_thousands FROM scat WHERE measure = 'tech_employment' GROUP BY 1, 2),
wf AS (SELECT DISTINCT ON (country_code, year) country_code, year, total_thousands FROM workforce),
tet AS (SELECT te.*, coalesce(wf.total_thousands, 150000.0) AS tot FROM te LEFT JOIN wf ON wf.country_code = te.country_code AND wf.year = te.year),
series_rows AS (SELECT country_code, year, (SELECT max(code_b) FROM industries WHERE common_name = 'Technology') AS industry_code, 'Technology' AS industry,
                       employment_thousands * 1000.0 AS employment_count,
                       round_even(employment_thousands / nullif(tot, 0) * 100.0 * 100.0, 0) / 100.0 AS employment_pct FROM tet)
SELECT * FROM (SELECT * FROM cube_rows UNION ALL SELECT * FROM series_rows) WHERE year BETWEEN 2010 AND 2024
