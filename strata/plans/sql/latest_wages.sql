-- PPP wages by industry in the latest year of 2010-2024, total row removed first.
WITH f AS (SELECT * FROM wage_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name, i.common_name AS industry FROM f JOIN countries c ON c.country_code = f.country_code JOIN industries i ON i.industry_id = f.industry_id),
k AS (SELECT * FROM s WHERE year BETWEEN 2010 AND 2024 AND industry <> 'Total')
SELECT country_code, country_name, industry, year, wage_annual_usd_ppp::DOUBLE AS wage_annual_usd_ppp
FROM k WHERE year = (SELECT max(year) FROM k)
