-- 2015-2019 unemployment as an index with 2015 = 100.
WITH f AS (SELECT * FROM unemployment_facts QUALIFY row_number() OVER (PARTITION BY country_code, year, month, age_group ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name FROM f JOIN countries c ON c.country_code = f.country_code WHERE f.month IS NULL AND f.age_group = 'total'),
r AS (SELECT country_code, year, unemployment_rate::DOUBLE AS rate FROM s WHERE year BETWEEN 2015 AND 2019),
b AS (SELECT country_code, rate AS base FROM r WHERE year = 2015)
SELECT r.country_code, r.year, r.rate AS unemployment_rate,
       round_even(r.rate / nullif(b.base, 0) * 100.0 * 10, 0) / 10 AS indexed
FROM r LEFT JOIN b USING (country_code)
