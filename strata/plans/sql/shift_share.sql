-- Change in employment per area and industry from 2010 to 2024: overall growth, the industry's own, and the rest.
WITH f AS (SELECT * FROM employment_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, i.common_name AS industry FROM f JOIN countries c ON c.country_code = f.country_code JOIN industries i ON i.industry_id = f.industry_id
      WHERE i.common_name <> 'Total' AND employment_count IS NOT NULL),
p AS (SELECT a.country_code, a.industry_id, a.industry, a.employment_count AS s, b.employment_count AS e
      FROM s a JOIN s b ON b.country_code = a.country_code AND b.industry_id = a.industry_id WHERE a.year = 2010 AND b.year = 2024),
g AS (SELECT *, sum(e) OVER ()::DOUBLE / nullif(sum(s) OVER (), 0) - 1 AS g,
             sum(e) OVER (PARTITION BY industry_id)::DOUBLE / nullif(sum(s) OVER (PARTITION BY industry_id), 0) - 1 AS gi FROM p)
SELECT country_code, industry_id, industry, s AS start_count, e AS end_count, round(s * g, 2) AS growth_effect,
       round(s * (gi - g), 2) AS mix_effect, round(e - s * (1 + gi), 2) AS local_effect
FROM g
