-- Pre/post mean unemployment change per area and the difference from the previous area.
WITH f AS (SELECT * FROM unemployment_facts QUALIFY row_number() OVER (PARTITION BY country_code, year, month, age_group ORDER BY loaded_at DESC, id DESC) = 1),
s AS (SELECT f.*, c.country_name FROM f JOIN countries c ON c.country_code = f.country_code WHERE f.month IS NULL AND f.age_group = 'total'),
m AS (SELECT country_code, country_name,
             avg(CASE WHEN year BETWEEN 2015 AND 2019 THEN unemployment_rate END) AS pre_avg,
             avg(CASE WHEN year BETWEEN 2020 AND 2022 THEN unemployment_rate END) AS post_avg
      FROM s WHERE year BETWEEN 2015 AND 2022 GROUP BY country_code, country_name),
d AS (SELECT *, round((post_avg - pre_avg)::DECIMAL(38,10), 3) AS delta FROM m)
SELECT country_code, country_name, pre_avg::DOUBLE AS pre_avg, post_avg::DOUBLE AS post_avg, delta::DOUBLE AS delta,
       (delta - lag(delta) OVER (ORDER BY country_name, country_code))::DOUBLE AS did_estimate
FROM d
