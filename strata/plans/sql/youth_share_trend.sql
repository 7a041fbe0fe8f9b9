-- Per area, the linear trend of the youth-to-all-ages annual unemployment ratio.
WITH f AS (SELECT * FROM unemployment_facts QUALIFY row_number() OVER (PARTITION BY country_code, year, month, age_group ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name FROM f JOIN countries c ON c.country_code = f.country_code WHERE f.month IS NULL),
y AS (SELECT * FROM s WHERE age_group = '15-24'), o AS (SELECT * FROM s WHERE age_group = 'total'),
p AS (SELECT y.country_code, y.country_name, y.year::DOUBLE AS x,
             y.unemployment_rate::DOUBLE / o.unemployment_rate::DOUBLE AS r, y.year
      FROM y JOIN o ON o.country_code = y.country_code AND o.year = y.year
      WHERE y.unemployment_rate IS NOT NULL AND o.unemployment_rate IS NOT NULL AND o.unemployment_rate <> 0)
SELECT country_code, country_name, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
       regr_slope(r, x) AS slope, regr_intercept(r, x) AS intercept, regr_slope(r, x) > 0 AS pulling_away
FROM p GROUP BY country_code, country_name
