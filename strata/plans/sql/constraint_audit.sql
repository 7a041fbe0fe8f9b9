-- Violations of key, reference and not-null rules per fact table.
WITH u AS (SELECT * FROM unemployment_facts), e AS (SELECT * FROM employment_facts), w AS (SELECT * FROM wage_facts)
SELECT 'unemployment_facts' AS table_name, 'null_required' AS rule, count(*) FILTER (WHERE id IS NULL OR year IS NULL OR source IS NULL) AS violations FROM u
UNION ALL SELECT 'unemployment_facts', 'null_country', count(*) FILTER (WHERE country_code IS NULL) FROM u
UNION ALL SELECT 'unemployment_facts', 'orphan_country', count(*) FILTER (WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM countries)) FROM u
UNION ALL SELECT 'unemployment_facts', 'duplicate_id', count(*) - count(DISTINCT id) - (CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END) FROM u
UNION ALL SELECT 'unemployment_facts', 'repeated_natural_key', count(*) - (SELECT count(*) FROM (SELECT DISTINCT country_code, year, month, age_group FROM u)) FROM u
UNION ALL SELECT 'employment_facts', 'null_required', count(*) FILTER (WHERE id IS NULL OR year IS NULL OR source IS NULL) FROM e
UNION ALL SELECT 'employment_facts', 'null_country', count(*) FILTER (WHERE country_code IS NULL) FROM e
UNION ALL SELECT 'employment_facts', 'orphan_country', count(*) FILTER (WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM countries)) FROM e
UNION ALL SELECT 'employment_facts', 'orphan_industry', count(*) FILTER (WHERE industry_id IS NOT NULL AND industry_id NOT IN (SELECT industry_id FROM industries)) FROM e
UNION ALL SELECT 'employment_facts', 'duplicate_id', count(*) - count(DISTINCT id) - (CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END) FROM e
UNION ALL SELECT 'employment_facts', 'repeated_natural_key', count(*) - (SELECT count(*) FROM (SELECT DISTINCT country_code, industry_id, year FROM e)) FROM e
UNION ALL SELECT 'wage_facts', 'null_required', count(*) FILTER (WHERE id IS NULL OR year IS NULL OR source IS NULL) FROM w
UNION ALL SELECT 'wage_facts', 'null_country', count(*) FILTER (WHERE country_code IS NULL) FROM w
UNION ALL SELECT 'wage_facts', 'orphan_country', count(*) FILTER (WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM countries)) FROM w
UNION ALL SELECT 'wage_facts', 'orphan_industry', count(*) FILTER (WHERE industry_id IS NOT NULL AND industry_id NOT IN (SELECT industry_id FROM industries)) FROM w
UNION ALL SELECT 'wage_facts', 'duplicate_id', count(*) - count(DISTINCT id) - (CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END) FROM w
UNION ALL SELECT 'wage_facts', 'repeated_natural_key', count(*) - (SELECT count(*) FROM (SELECT DISTINCT country_code, industry_id, year FROM w)) FROM w
