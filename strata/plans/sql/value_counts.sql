-- Rows per age group, largest first.
SELECT age_group AS value, count(*) AS n FROM unemployment_facts WHERE age_group IS NOT NULL
GROUP BY 1 ORDER BY n DESC, value
