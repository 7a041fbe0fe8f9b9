-- Spells in which the three-month mean of unemployment stood half a point or more above its low of the past year.
WITH f AS (SELECT * FROM unemployment_facts QUALIFY row_number() OVER (PARTITION BY country_code, year, month, age_group ORDER BY loaded_at DESC, id DESC) = 1),
m AS (SELECT f.country_code, year * 12 + month - 1 AS m, unemployment_rate AS r FROM f JOIN countries c ON c.country_code = f.country_code
      WHERE month BETWEEN 1 AND 12 AND age_group = 'total' AND unemployment_rate IS NOT NULL),
l AS (SELECT a.country_code, a.m, sum(b.r) AS s FROM m a JOIN m b ON b.country_code = a.country_code AND b.m BETWEEN a.m - 2 AND a.m
      GROUP BY 1, 2 HAVING count(*) = 3),
x AS (SELECT a.country_code, a.m, a.s - min(b.s) AS rise FROM l a JOIN l b ON b.country_code = a.country_code AND b.m BETWEEN a.m - 12 AND a.m - 1
      GROUP BY a.country_code, a.m, a.s HAVING count(*) = 12),
o AS (SELECT *, m - row_number() OVER (PARTITION BY country_code ORDER BY m) AS run FROM x WHERE rise >= 1.5),
g AS (SELECT country_code, run, min(m) AS a, max(m) AS b, max(rise) AS rise, arg_min(m, (-rise, m)) AS p FROM o GROUP BY 1, 2)
SELECT country_code, make_date(a // 12, a % 12 + 1, 1) AS start_month, make_date(b // 12, b % 12 + 1, 1) AS end_month,
       make_date(p // 12, p % 12 + 1, 1) AS peak_month, rise::DOUBLE / 3 AS peak_rise
FROM g
