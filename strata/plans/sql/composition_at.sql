-- Industry shares in 2023 without the total row.
WITH f AS (SELECT * FROM employment_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name, i.common_name AS industry FROM f JOIN countries c ON c.country_code = f.country_code JOIN industries i ON i.industry_id = f.industry_id)
SELECT country_code, country_name, industry, employment_pct::DOUBLE AS employment_pct
FROM s WHERE year = 2023 AND industry <> 'Total'
