-- Span of years and the years missing inside it per area and industry.
WITH f AS (SELECT * FROM employment_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name, i.common_name AS industry FROM f JOIN countries c ON c.country_code = f.country_code JOIN industries i ON i.industry_id = f.industry_id),
g AS (SELECT country_code, industry_id, min(year) AS first_year, max(year) AS last_year,
             count(DISTINCT year) AS n_years, list(DISTINCT year) AS ys FROM s GROUP BY 1, 2)
SELECT country_code, industry_id, first_year, last_year, n_years,
       [y::INTEGER FOR y IN range(first_year, last_year + 1) IF NOT list_contains(ys, y)] AS missing_years
FROM g
