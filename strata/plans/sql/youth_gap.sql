-- Youth against all-ages annual unemployment per area and year.
WITH f AS (SELECT * FROM unemployment_facts QUALIFY row_number() OVER (PARTITION BY country_code, year, month, age_group ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name FROM f JOIN countries c ON c.country_code = f.country_code WHERE f.month IS NULL),
y AS (SELECT * FROM s WHERE age_group = '15-24'), o AS (SELECT * FROM s WHERE age_group = 'total')
SELECT y.country_code, y.country_name, y.year, y.unemployment_rate::DOUBLE AS youth_rate, o.unemployment_rate::DOUBLE AS total_rate,
       (y.unemployment_rate - o.unemployment_rate)::DOUBLE AS gap,
       round(y.unemployment_rate::DECIMAL(38,10) / nullif(o.unemployment_rate, 0)::DECIMAL(38,10), 2)::DOUBLE AS ratio
FROM y JOIN o ON o.country_code = y.country_code AND o.year = y.year
WHERE y.unemployment_rate IS NOT NULL AND o.unemployment_rate IS NOT NULL
