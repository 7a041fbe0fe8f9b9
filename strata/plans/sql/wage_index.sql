-- Focal-industry PPP wage as an index of the year's cross-area mean.
WITH f AS (SELECT * FROM wage_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name, i.common_name AS industry FROM f JOIN countries c ON c.country_code = f.country_code JOIN industries i ON i.industry_id = f.industry_id)
SELECT year, country_code, country_name, wage_annual_usd_ppp::DOUBLE AS wage_annual_usd_ppp,
       round(wage_annual_usd_ppp::DECIMAL(38,10) / nullif(avg(wage_annual_usd_ppp) OVER (PARTITION BY year), 0)::DECIMAL(38,10) * 100, 1)::DOUBLE AS index_vs_average
FROM s WHERE industry = 'Technology'
