"""Replace-by-publishing for job outputs: nothing is ever deleted.

A job writes each output into a new, uniquely named folder under its output
folder, then appends one marker row (name, path, order, time) to the
`_published` log there. The newest marker of a name is its current version,
so a replacement takes effect all at once, and only after the data is fully
written; a failed run leaves the previous version current. Old versions stay
until an operator's retention policy removes them. A log has one writer at
a time: jobs that write several outputs concurrently publish them together
afterwards with `publish_many`.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "_published"
LOG_SCHEMA = "name STRING, path STRING, seq BIGINT, published_at TIMESTAMP_NTZ"


def new_version(base: str, name: str) -> str:
    """A fresh folder for a new version of `name` under `base`."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base.rstrip('/')}/{name}/v={stamp}-{uuid.uuid4().hex[:10]}"


def publish(spark: SparkSession, base: str, name: str, path: str, seq: int = 0) -> None:
    """Make `path` the current version of `name` (append-only marker)."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(name, path, seq, now)], LOG_SCHEMA).write.mode("append").parquet(
        f"{base.rstrip('/')}/{LOG}")


def publish_many(spark: SparkSession, base: str, entries: list[tuple[str, str]], seq: int = 0) -> None:
    """Publish several (name, path) versions in one append."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = [(name, path, seq, now) for name, path in entries]
    spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(f"{base.rstrip('/')}/{LOG}")


def read_log(spark: SparkSession, base: str) -> DataFrame | None:
    """The log under `base`, or None if nothing was ever published there. Any
    other failure to read it is raised, so that existing versions never count
    as missing."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{base.rstrip('/')}/{LOG}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current(spark: SparkSession, base: str, name: str, before_seq: int | None = None) -> str | None:
    """Path of the current version of `name` (with `before_seq`, the newest
    one published with a smaller sequence number), or None."""
    log = read_log(spark, base)
    if log is None:
        return None
    log = log.where(F.col("name") == name)
    if before_seq is not None:
        log = log.where(F.col("seq") < before_seq)
    row = log.orderBy(F.col("seq").desc(), F.col("published_at").desc()).select("path").first()
    return None if row is None else row["path"]


def read_current(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame | None:
    path = current(spark, base, name)
    return None if path is None else spark.read.format(fmt).load(path)
