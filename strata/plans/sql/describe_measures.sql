-- Count, mean, sample std, min, exact quartiles and max of every stored measure.
WITH v AS (
  SELECT 'unemployment_facts' AS table_name, 'unemployment_rate' AS column_name, unemployment_rate::DOUBLE AS x FROM unemployment_facts UNION ALL
  SELECT 'employment_facts', 'employment_count', employment_count::DOUBLE FROM employment_facts UNION ALL
  SELECT 'employment_facts', 'employment_pct', employment_pct::DOUBLE FROM employment_facts UNION ALL
  SELECT 'wage_facts', 'wage_local', wage_local::DOUBLE FROM wage_facts UNION ALL
  SELECT 'wage_facts', 'wage_annual_usd_ppp', wage_annual_usd_ppp::DOUBLE FROM wage_facts)
SELECT table_name, column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY 1, 2
