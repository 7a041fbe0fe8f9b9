-- Difference-in-differences of every area against the control area HV.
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
