-- Herfindahl concentration of employment across industries per area and year.
WITH f AS (SELECT * FROM employment_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.country_code, c.country_name, f.year, f.employment_count::DOUBLE AS c, f.employment_count
      FROM f JOIN countries c ON c.country_code = f.country_code JOIN industries i ON i.industry_id = f.industry_id
      WHERE i.common_name <> 'Total' AND f.employment_count IS NOT NULL)
SELECT country_code, country_name, year, count(*) AS n_industries, sum(employment_count) AS total_employment,
       CASE WHEN sum(c) <> 0 THEN sum(c * c) / (sum(c) * sum(c)) END AS hhi,
       CASE WHEN sum(c) <> 0 THEN (sum(c) * sum(c)) / sum(c * c) END AS effective_industries
FROM s GROUP BY country_code, country_name, year
