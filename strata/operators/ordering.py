"""Global order over distributed rows: row numbers, previous rows and exact
quantiles without gathering a whole table (or a whole group) into one task.

`global_row_number` range-partitions rows by the order, sorts within each
partition and numbers rows by (partition offset + position in partition).
The per-partition counts form a table with one row per partition, so it is
bounded by the partition count and broadcast. The numbered rows are
checkpointed to the shared checkpoint folder, which fixes partition
membership for every later use and cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir

POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _in_order(df: DataFrame, order: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """`df` sorted by `order`, checkpointed, with its partition `_pid` and its place `_pos` there, from 0."""
    spark = df.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    pos = F.col("_mid").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    return ranged.withColumns({"_pid": F.shiftright(F.col("_mid"), POSITION_BITS), "_pos": pos}).drop("_mid")


def _after_earlier_partitions(ranged: DataFrame, size: Column) -> DataFrame:
    """Add `_offset`: the total `size` of all partitions before the row's own."""
    sizes = ranged.groupBy("_pid").agg(size.alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return ranged.join(F.broadcast(offsets), "_pid", "inner")


def global_row_number(df: DataFrame, order: Sequence[str | Column], name: str = "_rn",
                      partitions: int | None = None) -> DataFrame:
    """`df` with a 1-based row number `name` in ascending `order` (ties in any order)."""
    out = _after_earlier_partitions(_in_order(df, order, partitions), F.count(F.lit(1)))
    return out.withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(1)).drop("_pid", "_pos", "_offset")


def global_running_sum(df: DataFrame, order: Sequence[str | Column], value: str, name: str) -> DataFrame:
    """`df` with `name`: the sum of `value` over the row and all rows before it in ascending `order`."""
    out = _after_earlier_partitions(_in_order(df, order), F.sum(value))
    so_far = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn(name, F.col("_offset") + F.sum(value).over(so_far)).drop("_pid", "_pos", "_offset")


def with_previous(df: DataFrame, value: str, order: Sequence[str], out: str) -> DataFrame:
    """Add `out`: `value` of the previous row in one global `order` (null for
    the first row). An equi-join on row number replaces an unpartitioned window."""
    return previous_within(df, [], order, {value: out})


def previous_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: dict[str, str]) -> DataFrame:
    """For each row, columns of the previous row of the same `keys` group in
    `order` (`values` maps a column to its output name); nulls for a group's
    first row. Equivalent to `lag` over a window partitioned by `keys`, but the
    rows are numbered in one global order split by range, so a group holding
    a large share of all rows is spread over many tasks instead of one."""
    keys = list(keys)
    numbered = global_row_number(df, [*keys, *order])
    prev = numbered.select((F.col("_rn") + 1).alias("_prev_rn"), *[F.col(k).alias(f"_prev_key_{k}") for k in keys],
                           *[F.col(c).alias(o) for c, o in values.items()])
    cond = F.col("_rn") == F.col("_prev_rn")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_prev_key_{k}"))
    joined = numbered.join(prev, cond, "left")
    return joined.drop("_rn", "_prev_rn", *[f"_prev_key_{k}" for k in keys])


def exact_quantiles(values: DataFrame, group: Sequence[str], value: str, qs: Sequence[float]) -> DataFrame:
    """Exact quantiles of `value` per group by linear interpolation: for q,
    the value at 0-based position (n - 1) * q of the group's sorted non-null
    values, interpolated between neighbours.

    Equal values are counted before anything is sorted, so a value that most rows
    hold is one row here. The running sum of these counts tells which value stands at
    a position. Returns one row per group and q with columns `group..., q, quantile`.
    """
    group = list(group)
    v = values.where(F.col(value).isNotNull()).groupBy(*group, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    summed = global_running_sum(v, [*group, "_v"], "_c", "_upto")
    stats = summed.groupBy(*group).agg(F.sum("_c").alias("_n"), F.min(F.col("_upto") - F.col("_c")).alias("_first"))
    at = (F.col("_n") - 1) * F.col("q")
    targets = stats.select("*", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q")).select(
        *[F.col(k).alias(f"_key_{k}") for k in group], "q", (F.col("_first") + F.floor(at)).alias("_lo"),
        (F.col("_first") + F.ceil(at)).alias("_hi"), (at - F.floor(at)).alias("_frac"))

    def holds(position: str) -> Column:
        return (F.col(position) >= F.col("_upto") - F.col("_c")) & (F.col(position) < F.col("_upto"))

    # a few targets per group: Spark broadcasts them when their measured size allows
    cond = holds("_lo") | holds("_hi")
    for k in group:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    g = summed.join(targets, cond).groupBy(*group, "q", "_frac").agg(
        F.max(F.when(holds("_lo"), F.col("_v"))).alias("_lo_v"), F.max(F.when(holds("_hi"), F.col("_v"))).alias("_hi_v"))
    return g.select(*group, "q", (F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) * F.col("_frac")).alias("quantile"))
