-- A line fitted up to each year, against the wages of the next four years.
WITH f AS (SELECT * FROM wage_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name, i.common_name AS industry FROM f JOIN countries c ON c.country_code = f.country_code JOIN industries i ON i.industry_id = f.industry_id),
w AS (SELECT country_code, year, wage_annual_usd_ppp::DOUBLE AS w FROM s WHERE industry = 'Technology' AND wage_annual_usd_ppp IS NOT NULL),
fit AS (SELECT o.country_code, o.year, o.w, count(*) AS n, regr_slope(b.w, b.year) AS slope, regr_intercept(b.w, b.year) AS icept
        FROM w o JOIN w b ON b.country_code = o.country_code AND b.year <= o.year GROUP BY ALL HAVING count(*) >= 5),
se AS (SELECT fit.*, (SELECT sqrt(avg((b.w - slope * b.year - icept) ** 2)) FROM w b WHERE b.country_code = fit.country_code AND b.year <= fit.year) AS se FROM fit),
e AS (SELECT se.country_code, a.year - se.year AS horizon, slope * a.year + icept - a.w AS e, se.w AS last, a.w AS a, se
      FROM se JOIN w a ON a.country_code = se.country_code AND a.year BETWEEN se.year + 1 AND se.year + 4 WHERE a.w <> 0)
SELECT country_code, horizon, count(*) AS n, avg(e) AS bias, avg(abs(e) / abs(a) * 100) AS mape, avg(abs(last - a) / abs(a) * 100) AS naive_mape,
       avg((abs(e) <= 1.96 * se + 0.01)::INTEGER) AS coverage
FROM e GROUP BY ALL
