-- Control area's 2023 focal-industry wage less each other area's.
WITH f AS (SELECT * FROM wage_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name, i.common_name AS industry FROM f JOIN countries c ON c.country_code = f.country_code JOIN industries i ON i.industry_id = f.industry_id),
v AS (SELECT country_code, wage_annual_usd_ppp::DOUBLE AS value FROM s
      WHERE industry = 'Technology' AND year = 2023 AND wage_annual_usd_ppp IS NOT NULL)
SELECT a.country_code, a.value, c.value AS control_value, c.value - a.value AS gap,
       (c.value / nullif(a.value, 0) - 1) * 100 AS gap_pct
FROM v a JOIN v c ON c.country_code = 'HV' WHERE a.country_code <> 'HV'
