-- Annual all-ages unemployment for 2010-2024.
WITH f AS (SELECT * FROM unemployment_facts QUALIFY row_number() OVER (PARTITION BY country_code, year, month, age_group ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name FROM f JOIN countries c ON c.country_code = f.country_code WHERE f.month IS NULL AND f.age_group = 'total')
SELECT year, country_code, country_name, unemployment_rate::DOUBLE AS unemployment_rate
FROM s WHERE year BETWEEN 2010 AND 2024
