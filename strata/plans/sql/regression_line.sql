-- Unemployment on focal-industry share per area, evaluated at 100 points.
WITH e AS (SELECT * FROM employment_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
u AS (SELECT * FROM unemployment_facts WHERE month IS NULL AND age_group = 'total'
      QUALIFY row_number() OVER (PARTITION BY country_code, year, month, age_group ORDER BY loaded_at DESC, id DESC) = 1),
p AS (SELECT e.country_code, e.employment_pct::DOUBLE AS x, u.unemployment_rate::DOUBLE AS y
      FROM e JOIN industries i ON i.industry_id = e.industry_id AND i.common_name = 'Technology'
      JOIN countries c ON c.country_code = e.country_code
      JOIN u ON u.country_code = e.country_code AND u.year = e.year
      WHERE e.employment_pct IS NOT NULL AND u.unemployment_rate IS NOT NULL),
fit AS (SELECT country_code, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, min(x) AS lo, max(x) AS hi
        FROM p GROUP BY 1 HAVING count(*) >= 2 AND max(x) > min(x)),
pts AS (SELECT fit.*, r.range::INTEGER AS point,
               CASE WHEN r.range = 99 THEN hi ELSE lo + r.range * (hi - lo) / 99 END AS x FROM fit, range(0, 100) r)
SELECT country_code, point, x, slope * x + intercept AS y FROM pts
