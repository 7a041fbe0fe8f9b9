"""Continuous ingestion of landed documents with Structured Streaming.

Two streaming queries read the same landing folder:

* a quarantine query appends unusable documents, each once with its reason, to a
  Parquet table through the file sink, which is exactly-once across restarts;
* a current-value query decodes usable documents and keeps, per key, the
  value of the latest fetch (fetched_at, then doc_id) in Spark's state store
  with a `max_by` aggregation. Arrival order therefore never matters: a late
  landing of an older fetch cannot replace a newer value and a redelivered
  document changes nothing.

Each micro-batch emits only the keys whose latest value changed (update
mode); `foreachBatch` upserts them into the current table, whose key-hash
buckets are rewritten only when touched and published in an append-only log.
A replayed batch publishes again from the same earlier versions, so restarts
neither lose nor double count. Progress and
state live under the query checkpoints in the given state folder, which must
be on shared storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.plans.landing import bundle_reasons, cube_reasons
from strata.session import run_dir
from strata.sources import versions
from strata.sources.bundles import month_of, observations, parse_bundles
from strata.sources.jsonstat import cell_name, decode_cells, parse_cubes
from strata.sources.tables import CUBE_DOC_SCHEMA, SERIES_DOC_SCHEMA

MONTH_KEYS = ["series_id", "year", "month"]
MONTH_COLUMNS = ["series_id", "year", "month", "country_code", "value", "doc_id", "fetched_at"]
CELL_KEYS = ["country_code", "table_code", "cell"]
CELL_COLUMNS = ["country_code", "table_code", "cell", "value", "doc_id", "fetched_at"]


def landing_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in `folder` (optionally only in
    files or folders of it that match `pattern`), under a declared schema."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(f"{folder.rstrip('/')}/{pattern}" if pattern else folder)


def month_candidates(docs: DataFrame) -> DataFrame:
    """Monthly observations (2010-2024, M01-M12) of the landed bundles, with
    the fields that decide which fetch is current. Bundles that do not parse
    yield no observations, so nothing unusable reaches the state."""
    o = observations(parse_bundles(docs), 2010, 2024).withColumn("month", month_of(F.col("period")))
    return o.where(F.col("month").isNotNull())


def latest_months(candidates: DataFrame) -> DataFrame:
    order = F.struct("fetched_at", "doc_id", (-F.col("series_pos")).alias("sp"), (-F.col("obs_pos")).alias("op"))
    picked = F.max_by(F.struct("country_code", "value", "doc_id", "fetched_at"), order)
    return candidates.groupBy(*MONTH_KEYS).agg(picked.alias("_m")).select(
        *MONTH_KEYS, "_m.country_code", "_m.value", "_m.doc_id", "_m.fetched_at")


def latest_cells(docs: DataFrame) -> DataFrame:
    cells = decode_cells(parse_cubes(docs)).withColumn("cell", cell_name(F.col("coords")))
    picked = F.max_by(F.struct("value", "doc_id", "fetched_at"), F.struct("fetched_at", "doc_id"))
    return cells.groupBy(*CELL_KEYS).agg(picked.alias("_c")).select(
        *CELL_KEYS, "_c.value", "_c.doc_id", "_c.fetched_at")


class VersionedTable:
    """A keyed table kept as versions of hash buckets of its keys, published in
    an append-only log (`strata.sources.versions`); nothing is overwritten.

    An upsert rewrites only the buckets its changed keys fall into, so a
    micro-batch costs in proportion to the buckets it touches, not to the
    whole table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], columns: list[str], buckets: int = 64):
        self.spark, self.path, self.keys, self.columns = spark, path.rstrip("/"), keys, columns
        self.buckets = buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _paths(self, before_batch: int | None = None, only: list[int] | None = None) -> list[str]:
        """Current version path of each bucket (one small row per bucket)."""
        log = versions.read_log(self.spark, self.path)
        if log is None:
            return []
        log = log.where(F.col("name").startswith("bucket="))
        if before_batch is not None:
            log = log.where(F.col("seq") < before_batch)
        if only is not None:
            log = log.where(F.col("name").isin([f"bucket={b}" for b in only]))
        latest = log.groupBy("name").agg(F.max_by("path", F.struct("seq", "published_at")).alias("path"))
        return [r["path"] for r in latest.collect()]

    def read(self, before_batch: int | None = None, only: list[int] | None = None) -> DataFrame | None:
        """The current table (or the buckets `only`), as of before `before_batch`."""
        paths = self._paths(before_batch, only)
        return self.spark.read.parquet(*paths).select(*self.columns) if paths else None

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Publish new versions of the buckets `changed` touches: their rows of
        the newest earlier batch, with `changed` rows replacing rows of the
        same key (null-safe). A replayed batch starts from the same versions."""
        changed = changed.select(*self.columns).withColumn("_bucket", self._bucket()).repartition("_bucket")
        changed.persist()  # used several times
        try:
            self._publish(changed, batch_id)
        finally:
            changed.unpersist()

    def _publish(self, changed: DataFrame, batch_id: int) -> None:
        touched = [r["_bucket"] for r in changed.select("_bucket").distinct().collect()]
        if not touched:
            return
        prev = self.read(before_batch=batch_id, only=touched)
        if prev is None:
            merged = changed
        else:
            prev = prev.withColumn("_bucket", self._bucket())
            cond = None
            for k in self.keys:
                c = prev[k].eqNullSafe(changed[k])
                cond = c if cond is None else cond & c
            merged = prev.join(changed.select(*self.keys), cond, "left_anti").unionByName(changed)
        path = versions.new_version(self.path, f"batch={batch_id}")
        merged.write.partitionBy("_bucket").parquet(path)
        versions.publish_many(self.spark, self.path, [(f"bucket={b}", f"{path}/_bucket={b}") for b in touched],
                              seq=batch_id)


def _run(spark: SparkSession, docs: DataFrame, reasons: Callable[[DataFrame], DataFrame],
         current: DataFrame, table: VersionedTable, state_dir: str, available_now: bool = True) -> None:
    # the state holds the ids of unusable documents only
    quarantined = reasons(docs).where(F.col("reason").isNotNull()).dropDuplicates(["doc_id"])
    q1 = (quarantined.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{state_dir}/checkpoints/quarantine")
          .option("path", f"{state_dir}/quarantine"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    q2 = (current.writeStream.outputMode("update").foreachBatch(upsert)
          .option("checkpointLocation", f"{state_dir}/checkpoints/current"))
    if available_now:
        q1, q2 = q1.trigger(availableNow=True), q2.trigger(availableNow=True)
    running = []
    try:
        for writer in (q1, q2):
            running.append(writer.start())
        for q in running:
            q.awaitTermination()
    finally:
        for q in running:  # if one failed, the other one must not go on
            q.stop()


def ingest_series(spark: SparkSession, landing: str, state_dir: str, pattern: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame | None:
    """Ingest landed series bundles until caught up; return the current table
    of monthly values (None before any batch ran)."""
    docs = landing_stream(spark, landing, SERIES_DOC_SCHEMA, pattern, files_per_batch)
    table = VersionedTable(spark, f"{state_dir}/current", MONTH_KEYS, MONTH_COLUMNS)
    _run(spark, docs, bundle_reasons, latest_months(month_candidates(docs)), table, state_dir)
    return table.read()


def ingest_cubes(spark: SparkSession, landing: str, state_dir: str, pattern: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame | None:
    """Ingest landed cubes until caught up; return the current table of cells."""
    docs = landing_stream(spark, landing, CUBE_DOC_SCHEMA, pattern, files_per_batch)
    table = VersionedTable(spark, f"{state_dir}/current", CELL_KEYS, CELL_COLUMNS)
    _run(spark, docs, cube_reasons, latest_cells(docs), table, state_dir)
    return table.read()


def series_stream_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest a data set's landed series bundles as a stream until caught up
    and return the current monthly value of every series."""
    state_dir = state_dir or run_dir(spark, "series_stream")
    out = ingest_series(spark, data_dir, state_dir, pattern="series_docs*.parquet")
    return out if out is not None else spark.createDataFrame([], latest_months_schema(spark))


def cube_stream_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest a data set's landed cubes as a stream until caught up and return
    the current value of every cube cell."""
    state_dir = state_dir or run_dir(spark, "cube_stream")
    out = ingest_cubes(spark, data_dir, state_dir, pattern="cube_docs*.parquet")
    return out if out is not None else spark.createDataFrame([], latest_cells_schema(spark))


def latest_months_schema(spark: SparkSession) -> StructType:
    return latest_months(month_candidates(spark.createDataFrame([], SERIES_DOC_SCHEMA))).schema


def latest_cells_schema(spark: SparkSession) -> StructType:
    return latest_cells(spark.createDataFrame([], CUBE_DOC_SCHEMA)).schema
