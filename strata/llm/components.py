"""Connected components over an edge table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved


def components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Label every node of `edges` (`a`, `b`: longs) with its component's smallest node.

    Alternates two steps until the edges stop changing: link each node's larger
    neighbours to the smallest one, then its smaller neighbours likewise. Every
    step is a grouped minimum and a join, so a hub with many neighbours is
    pre-aggregated and its edges can be split over tasks. Self-loops and null
    ends are ignored. Returns `node`, `component`; isolated nodes are absent.
    """
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = saved(current.distinct(), job)
    before = None
    while True:
        both = current.union(current.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        linked = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = saved(linked.union(low.select("a", F.col("m").alias("b"))).distinct(), job)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
