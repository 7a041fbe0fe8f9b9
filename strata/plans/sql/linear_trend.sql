-- Least-squares trend of the focal-industry wage per area, 2010-2024.
WITH f AS (SELECT * FROM wage_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name, i.common_name AS industry FROM f JOIN countries c ON c.country_code = f.country_code JOIN industries i ON i.industry_id = f.industry_id),
tw AS (SELECT country_code, year, wage_annual_usd_ppp::DOUBLE AS w FROM s
       WHERE industry = 'Technology' AND wage_annual_usd_ppp IS NOT NULL),
k AS (SELECT * FROM tw WHERE year BETWEEN 2010 AND 2024),
fit AS (SELECT country_code, regr_slope(w, year) AS slope, regr_intercept(w, year) AS intercept FROM k GROUP BY 1)
SELECT k.country_code, k.year, k.w AS wage_annual_usd_ppp, fit.slope, fit.intercept, fit.slope * k.year + fit.intercept AS fitted
FROM k JOIN fit USING (country_code)
