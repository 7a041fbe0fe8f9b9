-- Spread of the focal-industry PPP wage across areas per year.
WITH f AS (SELECT * FROM wage_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.year, f.wage_annual_usd_ppp::DOUBLE AS w FROM f JOIN countries c ON c.country_code = f.country_code
      JOIN industries i ON i.industry_id = f.industry_id WHERE i.common_name = 'Technology' AND f.wage_annual_usd_ppp IS NOT NULL),
q AS (SELECT year, count(*) AS n_areas, quantile_cont(w, 0.25) AS p25, quantile_cont(w, 0.5) AS median,
             quantile_cont(w, 0.75) AS p75 FROM s GROUP BY year)
SELECT year, n_areas, p25, median, p75, p75 - p25 AS iqr, (p75 - p25) / nullif(median, 0) AS iqr_to_median FROM q
