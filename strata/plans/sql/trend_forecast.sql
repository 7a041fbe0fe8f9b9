-- All-years focal-industry wage trend extended to 2025-2028 with a 1.96 se band.
WITH f AS (SELECT * FROM wage_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name, i.common_name AS industry FROM f JOIN countries c ON c.country_code = f.country_code JOIN industries i ON i.industry_id = f.industry_id),
tw AS (SELECT country_code, year, wage_annual_usd_ppp::DOUBLE AS w FROM s
       WHERE industry = 'Technology' AND wage_annual_usd_ppp IS NOT NULL),
fit AS (SELECT country_code, regr_slope(w, year) AS slope, regr_intercept(w, year) AS intercept,
               regr_count(w, year) AS n, regr_syy(w, year) AS syy, regr_sxy(w, year) AS sxy
        FROM tw GROUP BY 1 HAVING count(DISTINCT year) >= 2),
g AS (SELECT *, sqrt(greatest(syy - slope * sxy, 0) / n) AS se FROM fit)
SELECT g.country_code, y.year::INTEGER AS year, g.slope * y.year + g.intercept AS forecast,
       g.slope * y.year + g.intercept - 1.96 * g.se AS lower, g.slope * y.year + g.intercept + 1.96 * g.se AS upper,
       g.slope, g.se
FROM g, (SELECT range AS year FROM range(2025, 2029)) y
