"""Harmonisation of landed statistics into annual panels.

Frequencies (monthly to annual means), units (bill per person, hourly or
monthly to annual), currencies (PPP factors) and industry labels (many source
spellings to one common name) are reconciled here as joins and grouped
aggregates. Lookups that grow with the data (PPP factors, workforce totals,
areas) are joined with the strategy Spark picks from their measured size; the
fixed-size label crosswalk is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numeric import round_half_even

PPP_FALLBACK = 10.5
WORKFORCE_FALLBACK = 150000.0
HOURS_PER_YEAR = 2080
MONTHS_PER_YEAR = 12
INTERNATIONAL_UNIT = "IUD"


def code_of(codes: Column, dimension: str) -> Column:
    return F.try_element_at(codes, F.lit(dimension))


def year_of(codes: Column) -> Column:
    """A cell's year: its time dimension code read as an integer (else null)."""
    return code_of(codes, "Tid").try_cast("int")


def industries_with_measures(dims: DataFrame, patterns: dict[str, tuple[str, ...]],
                             dimension: str = "NACE") -> DataFrame:
    """(area, industry code, industry label) of one table's cube dimensions,
    each row carrying the area's measure codes: per name in `patterns`, the
    first ContentsCode category (by position) whose code or label,
    lower-cased, contains one of the listed words.

    The measure codes are window aggregates over the area, so the dimension
    table is read by one consumer only (two filtered consumers would each
    recompute it, since their filters are pushed below its aggregation).
    """
    area = Window.partitionBy("country_code")
    contents = F.col("dimension") == "ContentsCode"
    text_code, text_label = F.lower(F.col("code")), F.lower(F.col("label"))
    cols = []
    for name, words in patterns.items():
        hit = F.lit(False)
        for w in words:
            hit = hit | text_code.contains(w) | F.coalesce(text_label.contains(w), F.lit(False))
        pick = contents & hit
        cols.append(F.min_by(F.when(pick, F.col("code")), F.when(pick, F.struct("position", "code"))).over(area).alias(name))
    with_codes = dims.select("country_code", "dimension", "code", "label", *cols)
    return with_codes.where(F.col("dimension") == dimension).select(
        "country_code", F.col("code").alias("industry_code"), F.col("label").alias("industry_label"), *patterns)


def map_labels(df: DataFrame, label_col: str, industry_labels: DataFrame, out_col: str = "industry") -> DataFrame:
    """Common name for a source label (exact text); unknown labels pass through.

    The label crosswalk is a small fixed lookup, so it is broadcast.
    """
    lk = industry_labels.select(F.col("label").alias("_lbl"), F.col("common_name").alias("_common"))
    j = df.join(F.broadcast(lk), F.col(label_col) == F.col("_lbl"), "left")
    return j.withColumn(out_col, F.coalesce(F.col("_common"), F.col(label_col))).drop("_lbl", "_common")


def total_labels(industry_labels: DataFrame, total: str = "Total") -> DataFrame:
    return industry_labels.where(F.col("common_name") == total).select(F.col("label").alias("_total_label"))


def unique_lookup(df: DataFrame, keys: list[str]) -> DataFrame:
    """A lookup whose rows sharing a key are exact copies, each key once."""
    return df.dropDuplicates(keys)


def ppp_factor(rows: DataFrame, ppp_factors: DataFrame, countries: DataFrame,
               fallback: float = PPP_FALLBACK) -> DataFrame:
    """Attach each row's PPP `factor` for its own (area, year): 1 for areas
    whose currency is the international unit, else the published factor, else
    `fallback` when the factor is missing or null."""
    ppp = unique_lookup(ppp_factors, ["country_code", "year"]).select("country_code", "year", F.col("factor").alias("_f"))
    cur = countries.select("country_code", F.col("currency").alias("_currency"))
    j = rows.join(ppp, ["country_code", "year"], "left").join(cur, "country_code", "left")
    factor = (F.when(F.col("_currency") == INTERNATIONAL_UNIT, F.lit(1.0))
              .otherwise(F.coalesce(F.col("_f"), F.lit(fallback))))
    return j.withColumn("factor", factor).drop("_f", "_currency")


def workforce_total(rows: DataFrame, workforce: DataFrame, fallback: float = WORKFORCE_FALLBACK) -> DataFrame:
    """Attach `total_thousands` for (area, year) from the workforce lookup,
    or `fallback` when missing or null."""
    wf = unique_lookup(workforce, ["country_code", "year"]).select(
        "country_code", "year", F.col("total_thousands").alias("_t"))
    j = rows.join(wf, ["country_code", "year"], "left")
    return j.withColumn("total_thousands", F.coalesce(F.col("_t"), F.lit(fallback))).drop("_t")


def annual_mean(months: DataFrame, value: str = "value", keys=("country_code", "year"), out: str = "value") -> DataFrame:
    """Unweighted mean of the months present per key (null when all are null)."""
    return months.groupBy(*keys).agg(F.avg(value).alias(out))


def annualise(amount: Column, unit_tag: Column) -> Column:
    """Annual amount from a unit tag ending '_hourly' (x2080), '_monthly' (x12)
    or '_annual' (x1); any other tag gives null."""
    mult = (F.when(unit_tag.endswith("_hourly"), F.lit(HOURS_PER_YEAR))
            .when(unit_tag.endswith("_monthly"), F.lit(MONTHS_PER_YEAR))
            .when(unit_tag.endswith("_annual"), F.lit(1)))
    return amount * mult


def share_pct(part: Column, total: Column, digits: int = 2) -> Column:
    """part / total * 100, rounded half to even; null for a null or zero total."""
    return round_half_even(F.try_divide(part, total) * F.lit(100.0), digits)
