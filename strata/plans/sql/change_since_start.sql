-- Unemployment less the first year of the whole series, shown for 2015-2024.
WITH f AS (SELECT * FROM unemployment_facts QUALIFY row_number() OVER (PARTITION BY country_code, year, month, age_group ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name FROM f JOIN countries c ON c.country_code = f.country_code WHERE f.month IS NULL AND f.age_group = 'total'),
c AS (SELECT country_code, country_name, year, unemployment_rate::DOUBLE AS unemployment_rate,
             round(unemployment_rate - first_value(unemployment_rate) OVER (PARTITION BY country_code ORDER BY year), 2)::DOUBLE AS change_from_baseline
      FROM s)
SELECT * FROM c WHERE year BETWEEN 2015 AND 2024
