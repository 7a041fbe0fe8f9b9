-- Every pair of areas compared: the five nearest paths of 2015-2019 are the controls.
WITH f AS (SELECT * FROM unemployment_facts QUALIFY row_number() OVER (PARTITION BY country_code, year, month, age_group ORDER BY loaded_at DESC, id DESC) = 1),
r AS (SELECT f.country_code, year, unemployment_rate AS r FROM f JOIN countries c ON c.country_code = f.country_code
      WHERE month IS NULL AND age_group = 'total' AND unemployment_rate IS NOT NULL AND year BETWEEN 2015 AND 2022),
a AS (SELECT country_code, list(r ORDER BY year) FILTER (year < 2020) AS p, avg(r::DOUBLE) FILTER (year >= 2020) - avg(r::DOUBLE) FILTER (year < 2020) AS change
      FROM r GROUP BY 1 HAVING count(*) FILTER (year < 2020) = 5 AND count(*) FILTER (year >= 2020) > 0),
d AS (SELECT a.country_code, a.change, b.country_code AS other, b.change AS other_change,
             list_sum([((a.p[i] - a.p[1]) - (b.p[i] - b.p[1])) ** 2 FOR i IN [2, 3, 4, 5]]) AS d
      FROM a JOIN a b ON a.country_code <> b.country_code),
k AS (SELECT *, round(d * 10000)::BIGINT AS e FROM d QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY e, other) <= 5)
SELECT country_code, list(other ORDER BY e, other) AS controls, max(e) / 10000 AS max_distance, any_value(change) AS change, avg(other_change) AS control_change,
       any_value(change) - avg(other_change) AS did
FROM k GROUP BY 1
