-- Each area's wage trend against the control area's, gap at 2028.
WITH f AS (SELECT * FROM wage_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name, i.common_name AS industry FROM f JOIN countries c ON c.country_code = f.country_code JOIN industries i ON i.industry_id = f.industry_id),
tw AS (SELECT country_code, year, wage_annual_usd_ppp::DOUBLE AS w FROM s
       WHERE industry = 'Technology' AND wage_annual_usd_ppp IS NOT NULL),
fit AS (SELECT country_code, regr_slope(w, year) AS slope, regr_intercept(w, year) AS intercept,
               regr_count(w, year) AS n, regr_syy(w, year) AS syy, regr_sxy(w, year) AS sxy
        FROM tw GROUP BY 1 HAVING count(DISTINCT year) >= 2)
SELECT a.country_code, a.slope, c.slope AS control_slope,
       (c.slope * 2028 + c.intercept) - (a.slope * 2028 + a.intercept) AS gap_2028
FROM fit a JOIN fit c ON c.country_code = 'HV' WHERE a.country_code <> 'HV'
