"""Headed CSV exchange files: writing exports and reading them back by header.

Fields holding the delimiter, quotes or line breaks are quoted and inner
quotes doubled (RFC 4180), so labels such as 'Fishing, and "other" work' or
'Transport and storage ' (with its trailing blank) and codes such as '00-99'
survive a round trip. Reading matches columns by header
name, not position, and applies the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Blanks around a field are data (source labels carry trailing blanks), so the
# writer's and reader's default trimming is switched off.
OPTIONS = {"header": "true", "quote": '"', "escape": '"',
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder at a new path; nulls are empty fields and
    empty strings are written as "" so the two stay apart."""
    df.write.options(**OPTIONS).option("nullValue", "").option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headed CSV files, matching columns by header name, with the
    declared `schema` ('name TYPE, ...'). Quoted line breaks are allowed."""
    raw = (spark.read.options(**OPTIONS).option("multiLine", "true").option("nullValue", "")
           .option("emptyValue", "").csv(path))
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    return raw.select(*[F.col(f"`{name}`").cast(typ.strip().lower()).alias(name) for name, typ in fields])
