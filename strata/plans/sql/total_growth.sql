-- Growth of the focal-industry wage from each area's first year to its last.
WITH f AS (SELECT * FROM wage_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name, i.common_name AS industry FROM f JOIN countries c ON c.country_code = f.country_code JOIN industries i ON i.industry_id = f.industry_id),
t AS (SELECT country_code, year, wage_annual_usd_ppp::DOUBLE AS w FROM s WHERE industry = 'Technology'),
b AS (SELECT country_code, min(year) AS first_year, max(year) AS last_year FROM t GROUP BY 1)
SELECT b.country_code, b.first_year, b.last_year, t0.w AS w0, t1.w AS w1, (t1.w - t0.w) / nullif(t0.w, 0) * 100 AS growth_pct
FROM b JOIN t t0 ON t0.country_code = b.country_code AND t0.year = b.first_year
       JOIN t t1 ON t1.country_code = b.country_code AND t1.year = b.last_year
