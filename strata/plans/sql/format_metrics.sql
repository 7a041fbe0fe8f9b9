-- Display text of the headline figures.
WITH tg AS (
WITH f AS (SELECT * FROM wage_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name, i.common_name AS industry FROM f JOIN countries c ON c.country_code = f.country_code JOIN industries i ON i.industry_id = f.industry_id),
t AS (SELECT country_code, year, wage_annual_usd_ppp::DOUBLE AS w FROM s WHERE industry = 'Technology'),
b AS (SELECT country_code, min(year) AS first_year, max(year) AS last_year FROM t GROUP BY 1)
SELECT b.country_code, b.first_year, b.last_year, t0.w AS w0, t1.w AS w1, (t1.w - t0.w) / nullif(t0.w, 0) * 100 AS growth_pct
FROM b JOIN t t0 ON t0.country_code = b.country_code AND t0.year = b.first_year
       JOIN t t1 ON t1.country_code = b.country_code AND t1.year = b.last_year
),
de AS (
WITH f AS (SELECT * FROM unemployment_facts QUALIFY row_number() OVER (PARTITION BY country_code, year, month, age_group ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name FROM f JOIN countries c ON c.country_code = f.country_code WHERE f.month IS NULL AND f.age_group = 'total'),
m AS (SELECT country_code,
             avg(CASE WHEN year BETWEEN 2015 AND 2019 THEN unemployment_rate::DOUBLE END) AS pre_avg,
             avg(CASE WHEN year BETWEEN 2020 AND 2022 THEN unemployment_rate::DOUBLE END) AS post_avg,
             count(CASE WHEN year BETWEEN 2015 AND 2019 THEN unemployment_rate END) AS n_pre,
             count(CASE WHEN year BETWEEN 2020 AND 2022 THEN unemployment_rate END) AS n_post
      FROM s WHERE year BETWEEN 2015 AND 2022 GROUP BY country_code),
k AS (SELECT * FROM m WHERE pre_avg IS NOT NULL AND post_avg IS NOT NULL)
SELECT a.country_code, a.pre_avg AS pre, a.post_avg AS post, c.pre_avg AS control_pre, c.post_avg AS control_post,
       (a.post_avg - a.pre_avg) - (c.post_avg - c.pre_avg) AS did
FROM k a JOIN k c ON c.country_code = 'HV' WHERE a.country_code <> 'HV'
),
wf AS (SELECT * FROM wage_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
ws AS (SELECT wf.country_code, wf.wage_annual_usd_ppp::DOUBLE AS v FROM wf
       JOIN countries c ON c.country_code = wf.country_code JOIN industries i ON i.industry_id = wf.industry_id
       WHERE i.common_name = 'Technology' AND wf.year = 2023 AND wf.country_code IN ('WS', 'HV')),
ef AS (SELECT * FROM employment_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
es AS (SELECT ef.country_code, ef.employment_pct::DOUBLE AS v FROM ef
       JOIN countries c ON c.country_code = ef.country_code JOIN industries i ON i.industry_id = ef.industry_id
       WHERE i.common_name = 'Technology' AND ef.year = 2023 AND ef.country_code IN ('WS', 'HV')),
uf AS (SELECT * FROM unemployment_facts QUALIFY row_number() OVER (PARTITION BY country_code, year, month, age_group ORDER BY loaded_at DESC, id DESC) = 1),
ur AS (SELECT uf.country_code, uf.unemployment_rate::DOUBLE AS v FROM uf JOIN countries c ON c.country_code = uf.country_code
       WHERE uf.month IS NULL AND uf.age_group = 'total' AND uf.year = 2020 AND uf.country_code IN ('WS', 'HV')),
m AS (SELECT 'tech_wage_2023' AS metric, country_code, v AS value FROM ws
      UNION ALL SELECT 'rate_2020', country_code, v FROM ur
      UNION ALL SELECT 'tech_share_2023', country_code, v FROM es
      UNION ALL SELECT 'wage_growth_pct', country_code, growth_pct FROM tg WHERE country_code IN ('WS', 'HV')
      UNION ALL SELECT 'wage_gap_2023', NULL, (SELECT max(v) FROM ws WHERE country_code = 'HV') - (SELECT max(v) FROM ws WHERE country_code = 'WS')
      UNION ALL SELECT 'rate_gap_2020', NULL, (SELECT max(v) FROM ur WHERE country_code = 'HV') - (SELECT max(v) FROM ur WHERE country_code = 'WS')
      UNION ALL SELECT 'did', country_code, did FROM de WHERE country_code = 'WS'),
k AS (SELECT * FROM m WHERE value IS NOT NULL AND NOT isnan(value)),
t AS (SELECT *, CASE WHEN metric IN ('tech_wage_2023', 'wage_gap_2023', 'wage_growth_pct') THEN format('{:,.0f}', abs(value))
                     WHEN metric = 'did' THEN format('{:,.2f}', abs(value))
                     ELSE format('{:,.1f}', abs(value)) END AS mag,
             metric IN ('wage_gap_2023', 'rate_gap_2020', 'did') AS signed FROM k)
SELECT metric, country_code,
       CASE WHEN regexp_full_match(mag, '[0.,]+') THEN '' WHEN value < 0 THEN '-' WHEN value > 0 AND signed THEN '+' ELSE '' END || mag AS value_text,
       CASE WHEN signed THEN CASE WHEN value > 0 THEN 'higher' WHEN value < 0 THEN 'lower' WHEN value = 0 THEN 'equal' END END AS direction
FROM t
