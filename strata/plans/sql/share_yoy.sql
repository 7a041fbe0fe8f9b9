-- Focal-industry employment share with the previous row's share and the change.
WITH f AS (SELECT * FROM employment_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name, i.common_name AS industry FROM f JOIN countries c ON c.country_code = f.country_code JOIN industries i ON i.industry_id = f.industry_id)
SELECT year, country_code, country_name, employment_pct::DOUBLE AS employment_pct,
       (lag(employment_pct) OVER w)::DOUBLE AS prev_year_pct,
       round(employment_pct - lag(employment_pct) OVER w, 2)::DOUBLE AS yoy_change
FROM s WHERE industry = 'Technology'
WINDOW w AS (PARTITION BY country_code ORDER BY year)
