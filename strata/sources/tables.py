"""Reading the landing zone, lookups and warehouse tables of a data set.

A data set is a folder holding one Parquet file (or folder) per table, named
`<table>.parquet`. Reads are lazy: Catalyst pushes filters and column pruning
into each scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

LANDING_TABLES = ("cube_docs", "series_docs")
LOOKUP_TABLES = ("series_catalog", "countries", "industries", "industry_labels", "ppp_factors", "workforce")
FACT_TABLES = ("unemployment_facts", "employment_facts", "wage_facts")
ALL_TABLES = LANDING_TABLES + LOOKUP_TABLES + FACT_TABLES

SERIES_DOC_SCHEMA = StructType([
    StructField("doc_id", LongType()),
    StructField("country_code", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("landed_at", TimestampNTZType()),
    StructField("body", StringType()),
])
CUBE_DOC_SCHEMA = StructType([
    StructField("doc_id", LongType()),
    StructField("country_code", StringType()),
    StructField("table_code", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("landed_at", TimestampNTZType()),
    StructField("body", StringType()),
])
LANDING_SCHEMAS = {"cube_docs": CUBE_DOC_SCHEMA, "series_docs": SERIES_DOC_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one table of the data set.

    Landing tables hold JSON documents whose decoding costs far more CPU per
    byte than a scan; they are spread over more tasks when the scan alone
    yields few input partitions (see `spread`).
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df, "doc_id") if name in LANDING_TABLES else df


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition `df` by `key` over all cores, and over as many tasks as
    any shuffle has, when its scan has fewer partitions; otherwise leave it as read.

    A few large files of documents would otherwise be decoded by a few tasks,
    and a document takes many times its stored size once decoded, so that each
    of them would need memory for its share of the whole table. Partitioning by
    the document key also serves a later deduplication by that key without
    another shuffle.
    """
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if df.rdd.getNumPartitions() < tasks:
        return df.repartition(tasks, key)
    return df


class Tables:
    """Attribute access to the tables of one data set: `Tables(spark, d).wage_facts`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def register_views(self, names=ALL_TABLES) -> None:
        """Register each table as a temporary view under its own name."""
        for name in names:
            self.get(name).createOrReplaceTempView(name)
