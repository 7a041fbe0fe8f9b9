"""Load checks and profiles of a data set's tables.

Every profile is a single aggregation pass per table (row counts, null
counts, moments, quantiles), then reshaped to one row per table or column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.facts import NATURAL_KEYS, current_facts, with_country, with_industry
from strata.operators.ordering import exact_quantiles
from strata.sources.tables import ALL_TABLES, Tables

MEASURE_COLUMNS = (
    ("unemployment_facts", "unemployment_rate"),
    ("employment_facts", "employment_count"),
    ("employment_facts", "employment_pct"),
    ("wage_facts", "wage_local"),
    ("wage_facts", "wage_annual_usd_ppp"),
)
FACT_KIND = {"unemployment_facts": "unemployment", "employment_facts": "employment", "wage_facts": "wage"}
D = "double"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(spark: SparkSession, data_dir: str, tables=ALL_TABLES) -> DataFrame:
    """Row count of every table, exact duplicates included."""
    t = Tables(spark, data_dir)
    return _union([t.get(n).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(n).alias("table_name"), "n_rows") for n in tables])


def null_profile(spark: SparkSession, data_dir: str, tables=ALL_TABLES) -> DataFrame:
    """Type and null count of every column of every table (NaN and empty
    strings are values, not nulls). One aggregation pass per table."""
    t = Tables(spark, data_dir)
    parts = []
    for name in tables:
        df = t.get(name)
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("n_rows")] + [
            F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)]
        row = df.agg(*aggs)
        entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                     F.col(f"_n{i}").alias("n_null")) for i, f in enumerate(fields)])
        parts.append(row.select(F.lit(name).alias("table_name"), "n_rows", F.inline(entries)).select(
            "table_name", "column_name", "data_type", "n_rows", "n_null"))
    return _union(parts)


def distinct_values(spark: SparkSession, data_dir: str, table: str = "wage_facts",
                    column: str = "wage_local_currency") -> DataFrame:
    """Distinct values of one column (null included once), compared exactly."""
    return Tables(spark, data_dir).get(table).select(F.col(column).alias("value")).distinct()


def value_counts(spark: SparkSession, data_dir: str, table: str = "unemployment_facts",
                 column: str = "age_group") -> DataFrame:
    """Frequency of each non-null value of one column, largest first."""
    df = Tables(spark, data_dir).get(table).where(F.col(column).isNotNull())
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("n").desc(), F.col("value").asc())


def _describe(spark: SparkSession, data_dir: str, quantiles, columns) -> DataFrame:
    t = Tables(spark, data_dir)
    parts = []
    by_table: dict[str, list[str]] = {}
    for table, col in columns:
        by_table.setdefault(table, []).append(col)
    for table, cols in by_table.items():
        df = t.get(table)
        aggs = []
        for i, c in enumerate(cols):
            v = F.col(c).cast(D)
            aggs += [F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                     F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), quantiles(v).alias(f"q{i}")]
        row = df.agg(*aggs)
        entries = F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"), F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
            F.col(f"q{i}")[0].alias("p25"), F.col(f"q{i}")[1].alias("p50"), F.col(f"q{i}")[2].alias("p75"),
            F.col(f"hi{i}").alias("max")) for i, c in enumerate(cols)])
        parts.append(row.select(F.lit(table).alias("table_name"), F.inline(entries)))
    return _union(parts)


def describe_measures(spark: SparkSession, data_dir: str, columns=MEASURE_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of
    every stored measure over all rows.

    Moments come from one partially aggregated pass; the quartiles from a
    distributed sort of each measure's values (`exact_quantiles`), so no task
    ever holds a whole measure. `approx_describe` is the one-pass sketch form.
    """
    t = Tables(spark, data_dir)
    values = None
    for table, col in columns:
        part = t.get(table).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                   F.col(col).cast(D).alias("v"))
        values = part if values is None else values.unionByName(part)
    keys = ["table_name", "column_name"]
    moments = values.groupBy(*keys).agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_quantiles(values, keys, "v", [0.25, 0.5, 0.75])
    wide = q.groupBy(*keys).pivot("q", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    wide = wide.select(*keys, *[F.col(f"`{c}`").alias(n) for c, n in (("0.25", "p25"), ("0.5", "p50"), ("0.75", "p75"))])
    names = spark.createDataFrame(list(columns), "table_name STRING, column_name STRING")
    out = names.join(moments, keys, "left").join(wide, keys, "left")
    return out.select(*keys, F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      "mean", "std", "min", "p25", "p50", "p75", "max")


def approx_describe(spark: SparkSession, data_dir: str, columns=MEASURE_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """Count, mean, min and max exactly, and quartiles from a mergeable sketch
    (`percentile_approx`, rank error at most n / accuracy), so memory stays
    bounded however long the fact tables grow."""
    def quartiles(v):
        return F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)

    return _describe(spark, data_dir, quartiles, columns).select(
        "table_name", "column_name", "count", "mean", "min", "p25", "p50", "p75", "max")


def preview(spark: SparkSession, data_dir: str, table: str = "unemployment_facts", n: int = 8) -> DataFrame:
    """The n rows with the smallest id, all columns, by id (a top-k, not a sort)."""
    return Tables(spark, data_dir).get(table).orderBy("id").limit(n)


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year held by each warehouse fact table (all rows)."""
    t = Tables(spark, data_dir)
    return _union([t.get(n).agg(F.min("year").alias("first_year"), F.max("year").alias("last_year")).select(
        F.lit(n).alias("table_name"), "first_year", "last_year") for n in FACT_KIND])


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span of years per area and industry in the current employment facts,
    and the years missing inside the span. A group's year list holds at most
    one entry per distinct year, so it is small however many loads repeat."""
    t = Tables(spark, data_dir)
    f = with_industry(with_country(current_facts(t.employment_facts, "employment"), t.countries), t.industries)
    g = f.groupBy("country_code", "industry_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct("year").alias("n_years"), F.collect_set("year").alias("_years"))
    missing = F.array_except(F.sequence(F.col("first_year"), F.col("last_year")), F.col("_years"))
    return g.select("country_code", "industry_id", "first_year", "last_year", "n_years",
                    F.array_sort(missing).alias("missing_years"))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the warehouse's key, reference and not-null rules per fact
    table, zero counts included. Per table: one pass counts the row-level
    rules (dimension lookups as left joins), and two grouped counts find
    repeated ids and repeated natural keys."""
    t = Tables(spark, data_dir)
    countries = t.countries.select("country_code", F.lit(True).alias("_known_country"))
    industries = t.industries.select("industry_id", F.lit(True).alias("_known_industry"))
    parts = []
    for table, kind in FACT_KIND.items():
        df = t.get(table)
        has_industry = "industry_id" in df.columns
        j = df.join(countries, "country_code", "left")
        if has_industry:
            j = j.join(F.broadcast(industries), "industry_id", "left")
        rules = {
            "null_required": F.count_if(F.col("id").isNull() | F.col("year").isNull() | F.col("source").isNull()),
            "null_country": F.count_if(F.col("country_code").isNull()),
            "orphan_country": F.count_if(F.col("country_code").isNotNull() & F.col("_known_country").isNull()),
        }
        if has_industry:
            rules["orphan_industry"] = F.count_if(F.col("industry_id").isNotNull() & F.col("_known_industry").isNull())
        row = j.agg(*[v.alias(k) for k, v in rules.items()])
        parts.append(row.select(F.lit(table).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(k).alias("rule"), F.col(k).cast("long").alias("violations")) for k in rules]))))
        for rule, keys in (("duplicate_id", ["id"]), ("repeated_natural_key", list(NATURAL_KEYS[kind]))):
            extra = df.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("violations"))
            parts.append(extra.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"))
    return _union(parts)
