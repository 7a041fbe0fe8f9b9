"""Landed time-series bundles as Spark rows.

A bundle holds a request `status`, a `message` list and
`Results.series[]`, each series an id and a `data[]` list of observations
with text fields (`year`, `period` such as 'M01' or 'M13', `periodName`,
`value`). Parsing uses a declared schema and two positional explodes, all
inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from strata.functions.json import json_object

OBSERVATION = StructType([
    StructField("year", StringType()),
    StructField("period", StringType()),
    StructField("periodName", StringType()),
    StructField("value", StringType()),
    StructField("latest", StringType()),
])
SERIES = StructType([
    StructField("seriesID", StringType()),
    StructField("data", ArrayType(OBSERVATION)),
])
BUNDLE_SCHEMA = StructType([
    StructField("status", StringType()),
    StructField("message", ArrayType(StringType())),
    StructField("Results", StructType([StructField("series", ArrayType(SERIES))])),
])

SUCCEEDED = "REQUEST_SUCCEEDED"
META = ["doc_id", "country_code", "fetched_at"]
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def decimal_value(text: Column) -> Column:
    """The value text, blanks trimmed, as a double; '-', 'n/a' or other text gives null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))


def parse_bundles(docs: DataFrame) -> DataFrame:
    """Parse each bundle body once into `_bundle` (null fields when unparseable)."""
    return docs.select(*[c for c in docs.columns if c != "body"],
                       json_object(F.col("body"), BUNDLE_SCHEMA).alias("_bundle"))


def observations(parsed: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """One row per observation, with series and observation positions.

    `year` is the year text read as an integer; observations whose year is
    not an integer in [first_year, last_year] are dropped.
    """
    # Outer explodes plus null filters: Spark infers a non-empty filter for a
    # plain explode and pushes it below the parse, parsing each body again.
    s = parsed.select(*META, F.posexplode_outer("_bundle.Results.series").alias("series_pos", "_s"))
    s = s.where(F.col("_s").isNotNull())
    o = s.select(*META, "series_pos", F.col("_s.seriesID").alias("series_id"),
                 F.posexplode_outer("_s.data").alias("obs_pos", "_o"))
    o = o.where(F.col("_o").isNotNull())
    year = F.col("_o.year").try_cast("int")
    out = o.select(
        *META, F.col("series_pos").cast("int").alias("series_pos"), F.col("obs_pos").cast("int").alias("obs_pos"),
        "series_id", year.alias("year"), F.col("_o.period").alias("period"),
        F.col("_o.periodName").alias("period_name"), decimal_value(F.col("_o.value")).alias("value"))
    out = out.where(F.col("year").isNotNull())
    if first_year is not None:
        out = out.where(F.col("year") >= first_year)
    if last_year is not None:
        out = out.where(F.col("year") <= last_year)
    return out


def month_of(period: Column) -> Column:
    """Month number of a monthly period 'M01'..'M12'; null for 'M13' (annual) or others."""
    return F.when(period.rlike(r"^M(0[1-9]|1[0-2])$"), F.substring(period, 2, 2).cast("int"))
