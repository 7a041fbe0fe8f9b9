"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import run_dir
from strata.sources.tables import table_path

BROADCAST_ROWS = 200_000


def corpus_table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame, job: str, *by: str) -> DataFrame:
    """`df` written to a fresh folder under the cluster's shared checkpoint
    folder and read back: the work is done once, the lineage is cut, and a lost
    executor costs only the reads it was serving. Rows with one value of the
    columns `by` can be read without the others."""
    path = run_dir(df.sparkSession, job)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within this context Spark deletes the shuffle files of a query as soon as it
    ends, and not some time later: for jobs whose steps are all saved."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast if it has at most `rows` rows; a larger table is
    left to an ordinary shuffled join, which gives the same result."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def uniform(*cols: Column, seed: int = 0) -> Column:
    """A repeatable pseudo-random number strictly between 0 and 1 for each value of `cols`."""
    bits = F.shiftrightunsigned(F.xxhash64(*cols, F.lit(seed)), 12)
    return (bits.cast("double") + 0.5) / F.lit(float(1 << 52))
