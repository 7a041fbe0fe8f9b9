-- Row count of every table.
SELECT 'cube_docs' AS table_name, count(*) AS n_rows FROM cube_docs UNION ALL
SELECT 'series_docs', count(*) FROM series_docs UNION ALL
SELECT 'series_catalog', count(*) FROM series_catalog UNION ALL
SELECT 'countries', count(*) FROM countries UNION ALL
SELECT 'industries', count(*) FROM industries UNION ALL
SELECT 'industry_labels', count(*) FROM industry_labels UNION ALL
SELECT 'ppp_factors', count(*) FROM ppp_factors UNION ALL
SELECT 'workforce', count(*) FROM workforce UNION ALL
SELECT 'unemployment_facts', count(*) FROM unemployment_facts UNION ALL
SELECT 'employment_facts', count(*) FROM employment_facts UNION ALL
SELECT 'wage_facts', count(*) FROM wage_facts
