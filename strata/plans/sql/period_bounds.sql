-- First and last year of each fact table.
SELECT 'unemployment_facts' AS table_name, min(year) AS first_year, max(year) AS last_year FROM unemployment_facts UNION ALL
SELECT 'employment_facts', min(year), max(year) FROM employment_facts UNION ALL
SELECT 'wage_facts', min(year), max(year) FROM wage_facts
