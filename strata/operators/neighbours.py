"""Exact nearest neighbours among points with whole-number coordinates.

Space is cut into cells of 1, 2, 4, ... units. In the smallest cell around a point that
holds enough others, the nearest of these bound how far its neighbours can be. Only cells
within that reach are searched, through an equi-join on the cell, and what lies beyond it
is dropped before anything is ranked. So no point is compared with all others, and points
at one place are searched once.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir


def _cell(at: Column, level: Column, bits: int) -> Column:
    """The cell of 2^level units a side that holds `at`; at level `bits` there is only one."""
    return F.transform(at, lambda x: F.call_function("shiftright", x + F.lit(1 << bits - 1), level))


def candidates(places: DataFrame, k: int, dimensions: int, bits: int = 20) -> DataFrame:
    """For each place `at`, the places that may hold its k nearest `ids`, with their
    `distance`: all within the reach of the k + 1 nearest in its own cell."""
    levels = places.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("level"))
    levels = levels.withColumn("cell", _cell(F.col("at"), F.col("level"), bits))
    crowded = levels.groupBy("level", "cell").agg(F.sum(F.size("ids")).alias("_n")).where(F.col("_n") > k).select("level", "cell")
    bound = levels.join(crowded, ["level", "cell"]).groupBy("at").agg(F.min("level").alias("bound"))
    own = places.select("at").join(bound, "at", "left").select("at", F.coalesce("bound", F.lit(bits)).alias("level"))

    apart = [F.get("at", F.lit(i)) - F.get("_other", F.lit(i)) for i in range(dimensions)]
    distance = reduce(add, (d * d for d in apart)).alias("distance")
    held = levels.select("level", "cell", F.col("at").alias("_other"), "ids")
    beside = own.withColumn("cell", _cell(F.col("at"), F.col("level"), bits)).join(held, ["level", "cell"]).select("at", distance)
    rank = F.row_number().over(Window.partitionBy("at").orderBy("distance"))
    search = beside.withColumn("_n", rank).where(F.col("_n") <= k + 1).groupBy("at").agg(F.max("distance").alias("reach"))

    # cells at least as wide as the reach: those around the own one then cover it
    level = F.least(F.ceil(F.log2(F.greatest("reach", F.lit(1))) / 2), F.lit(bits)).cast("int")
    around = F.array(*[F.array(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=dimensions)])
    search = search.withColumn("level", level).withColumn("_own", _cell(F.col("at"), F.col("level"), bits))
    search = search.select("at", "reach", "level", F.explode(F.transform(around, lambda step: F.zip_with("_own", step, lambda c, s: c + s))).alias("cell"))
    side = F.pow(F.lit(2.0), F.col("level"))
    gaps = F.zip_with("at", "cell", lambda x, c: F.greatest(
        c * side - x - F.lit(1 << bits - 1), x + F.lit(1 << bits - 1) - (c + 1) * side, F.lit(0.0)))
    search = search.where(F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap) <= F.col("reach"))
    found = search.join(held, ["level", "cell"]).select("at", "reach", distance, "ids")
    return found.where(F.col("distance") <= F.col("reach")).drop("reach")


def nearest(points: DataFrame, k: int, dimensions: int, id_col: str, at_col: str = "at", bits: int = 20) -> DataFrame:
    """Each point's id with `neighbours`: its `k` nearest other points (fewer if there
    are fewer) as structs of `distance`, the squared one, and `id`, in that order.

    `at_col` holds an array of `dimensions` whole numbers from -2^(bits-1) to
    2^(bits-1) - 1. Ids are unique and not null.
    """
    shared_dir(points.sparkSession)
    p = points.select(F.col(id_col).alias("id"), F.col(at_col).cast("array<long>").alias("at"))
    # of the points at one place, only the first k + 1 can be among anyone's k nearest
    first = p.withColumn("_n", F.row_number().over(Window.partitionBy("at").orderBy("id"))).where(F.col("_n") <= k + 1)
    places = first.groupBy("at").agg(F.collect_list("id").alias("ids")).checkpoint()
    found = candidates(places, k, dimensions, bits).select("at", "distance", F.explode("ids").alias("id"))
    rank = F.row_number().over(Window.partitionBy("at").orderBy("distance", "id"))
    found = found.withColumn("_n", rank).where(F.col("_n") <= k + 1)
    near = found.groupBy("at").agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("_near"))
    others = F.slice(F.filter("_near", lambda n: n["id"] != F.col("id")), 1, k)
    return p.join(near, "at").select(F.col("id").alias(id_col), others.alias("neighbours"))
