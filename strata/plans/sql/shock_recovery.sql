-- Peak of monthly unemployment in 2020-2022 above the mean of 2019, and the first month back at it.
WITH f AS (SELECT * FROM unemployment_facts QUALIFY row_number() OVER (PARTITION BY country_code, year, month, age_group ORDER BY loaded_at DESC, id DESC) = 1),
m AS (SELECT f.country_code, year, make_date(year, month, 1) AS d, unemployment_rate AS r FROM f JOIN countries c ON c.country_code = f.country_code
      WHERE month BETWEEN 1 AND 12 AND age_group = 'total' AND unemployment_rate IS NOT NULL),
b AS (SELECT country_code, sum(r) AS s, count(*) AS n FROM m WHERE year = 2019 GROUP BY 1),
p AS (SELECT country_code, d AS peak_month, r AS peak_rate FROM m WHERE year BETWEEN 2020 AND 2022
      QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY r DESC, d) = 1),
j AS (SELECT *, (SELECT min(d) FROM m WHERE m.country_code = b.country_code AND d >= peak_month AND r * n <= s) AS back FROM b JOIN p USING (country_code))
SELECT country_code, s::DOUBLE / n AS baseline, peak_month, peak_rate::DOUBLE AS peak_rate, peak_rate::DOUBLE - s::DOUBLE / n AS rise,
       back AS recovered_month, datediff('month', peak_month, back)::INTEGER AS months_to_recover
FROM j
