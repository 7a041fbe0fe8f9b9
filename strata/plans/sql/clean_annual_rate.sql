-- Annual all-sexes, ages 15-74 unemployment rate per area from current cube cells.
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
        QUALIFY row_number() OVER (PARTITION BY country_code, table_code, cell ORDER BY fetched_at DESC, doc_id DESC) = 1)
SELECT country_code, year, value AS unemployment_rate FROM cur
WHERE table_code = 'UNEMP' AND kjonn = '0' AND alder = '15-74' AND contents = 'Prosent' AND year BETWEEN 2010 AND 2024
