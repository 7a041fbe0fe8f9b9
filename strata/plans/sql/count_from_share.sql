-- Headcount from a stored share and the workforce total, truncated.
WITH f AS (SELECT * FROM employment_facts QUALIFY row_number() OVER (PARTITION BY country_code, industry_id, year ORDER BY loaded_at DESC, id DESC) = 1),
w AS (SELECT DISTINCT ON (country_code, year) country_code, year, total_thousands FROM workforce),
j AS (SELECT f.country_code, f.industry_id, f.year, f.employment_pct::DOUBLE AS employment_pct,
             coalesce(w.total_thousands, 150000.0) AS total_thousands
      FROM f LEFT JOIN w ON w.country_code = f.country_code AND w.year = f.year WHERE f.employment_pct IS NOT NULL)
SELECT *, trunc(total_thousands * employment_pct / 100.0 * 1000.0)::BIGINT AS employment_count_est FROM j
