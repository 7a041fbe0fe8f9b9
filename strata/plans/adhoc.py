"""Caller-written SQL over a data set's tables registered as views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.tables import Tables

# Annual all-ages unemployment per area for a year range, latest load per key.
ANNUAL_RATES_SQL = """
SELECT u.country_code, c.country_name, u.year,
       max_by(u.unemployment_rate, struct(u.loaded_at, u.id)) AS unemployment_rate
FROM unemployment_facts u JOIN countries c ON c.country_code = u.country_code
WHERE u.month IS NULL AND u.age_group = 'total' AND u.year BETWEEN :start_year AND :end_year
GROUP BY u.country_code, c.country_name, u.year
"""


def run_sql(spark: SparkSession, data_dir: str, text: str, args: dict | None = None) -> DataFrame:
    """Register every table of the data set as a temporary view under its own
    name and run `text` with named parameters (`:name`) bound from `args`."""
    Tables(spark, data_dir).register_views()
    return spark.sql(text, args=args or {})


def sql_query(spark: SparkSession, data_dir: str, text: str = ANNUAL_RATES_SQL, args: dict | None = None) -> DataFrame:
    """Run caller-written SQL with named parameters over the loaded tables;
    by default annual unemployment per area for 2010-2024."""
    return run_sql(spark, data_dir, text, args if args is not None else {"start_year": 2010, "end_year": 2024})
