-- Years whose growth lies beyond the area's mean +/- one sample standard deviation.
WITH f AS (SELECT * FROM wage_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name, i.common_name AS industry FROM f JOIN countries c ON c.country_code = f.country_code JOIN industries i ON i.industry_id = f.industry_id),
g0 AS (SELECT country_code, country_name, year, wage_annual_usd_ppp AS w,
              lag(wage_annual_usd_ppp) OVER (PARTITION BY country_code ORDER BY year) AS p
       FROM s WHERE industry = 'Technology'),
g AS (SELECT country_code, country_name, year,
             round((w - p)::DECIMAL(38,10) / nullif(p, 0)::DECIMAL(38,10) * 100, 2) AS yoy_growth_pct
      FROM g0 WHERE w IS NOT NULL AND p IS NOT NULL AND p <> 0),
st AS (SELECT *, avg(yoy_growth_pct::DOUBLE) OVER (PARTITION BY country_code) AS mu,
              stddev_samp(yoy_growth_pct::DOUBLE) OVER (PARTITION BY country_code) AS sd FROM g)
SELECT country_code, country_name, year, yoy_growth_pct::DOUBLE AS yoy_growth_pct,
       round(mu::DECIMAL(38,10), 2)::DOUBLE AS country_mean, round(sd::DECIMAL(38,10), 2)::DOUBLE AS country_stddev,
       CASE WHEN sd IS NULL THEN 'normal' WHEN yoy_growth_pct > mu + sd THEN 'high outlier'
            WHEN yoy_growth_pct < mu - sd THEN 'low outlier' ELSE 'normal' END AS classification
FROM st
