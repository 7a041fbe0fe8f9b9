"""Mixing sources to target weights by Pareto order sampling.

A source that is to give more words than it has repeats every document a certain
whole number of times. The rest of its target is a sample without replacement:
documents are ranked by the odds of a random number divided by their inclusion
odds, and taken in that order until the words are met; one more document, chosen
by its size, closes the gap that whole documents leave. Documents that are long
against the target would overshoot it, so they are decided first, and the others
make up the rest. All follows from one table of sources, so the documents
themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import saved, small, uniform

WORD = r"[^\x20\x09-\x0D]+"
LONG = 0.01  # a document with more than this share of its source's target is long
STEPS = 4096  # rank ranges in which words are summed before any row is ordered


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words wanted from each source. `sizes` has one row per `source` with its
    `source_size`. Sources in code point order (null last) weigh `weights`, over
    and over, and share the sum of all sizes; none is given more than `most`
    times its size, and what it leaves is shared again by weight."""
    w = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("_w", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                  (F.row_number().over(w) - 1) % len(weights) + 1))
    weighed = weighed.withColumn("_cap", most * F.col("source_size"))
    # in order of cap per weight, sources are at their cap up to a point; the others share what is left
    fill = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before, rest = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(rest)
    levelled = weighed.withColumn("_level", F.when(level * F.col("_w") <= F.col("_cap"), level))
    final = F.min_by("_level", F.when(F.col("_level").isNotNull(), F.col("_cap") / F.col("_w"))).over(Window.partitionBy())
    return levelled.withColumn("target", F.least("_cap", F.coalesce(final * F.col("_w"), F.col("_cap")))).select(
        "source", "source_size", "target")


def choose_long(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """`plan` with `_long`, the odds of the long documents that the sampled share takes, and
    with `_need` and `_rest`: words still needed, and words of the documents that are not long.

    In Pareto order, a long document is taken if that brings them closer to their part of
    the words. Their part is in proportion, but enough for the others to make up the rest.
    """
    long = sizes.join(small(plan), "_key").where((F.col("_need") > 0) & (F.col("size") > LONG * F.col("target")))
    long = long.groupBy("_key", "_odds").agg(F.sum("size").cast("double").alias("size"))
    long = long.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("_odds", "size"))).alias("_docs"), F.sum("size").alias("_in_long"))
    plan = plan.join(long, "_key", "left").withColumn("_in_long", F.coalesce("_in_long", F.lit(0.0)))
    rest, words = F.col("source_size") - F.col("_in_long"), F.greatest("source_size", F.lit(1))
    plan = plan.withColumn("_part", F.greatest(F.col("_need") * F.col("_in_long") / words, F.col("_need") - rest))

    def decide(taken: Column, doc: Column) -> Column:
        more = taken["words"] + doc["size"]
        closer = F.abs(more - F.col("_part")) < F.abs(taken["words"] - F.col("_part"))
        return F.when(closer, F.struct(more.alias("words"), F.concat(taken["odds"], F.array(doc["_odds"])).alias("odds"))).otherwise(taken)

    none = F.struct(F.lit(0.0).alias("words"), F.array().cast("array<double>").alias("odds"))
    plan = plan.withColumn("_taken", F.coalesce(F.aggregate("_docs", none, decide), none))
    return plan.withColumns({"_long": F.col("_taken.odds"), "_rest": rest, "_need": F.greatest(F.col("_need") - F.col("_taken.words"), F.lit(0.0))}).drop(
        "_docs", "_in_long", "_part", "_taken")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """`docs` with `size` (words), `source_size`, `target` and `copies`, the
    number of times (0 to `most`) that the mix takes the document.

    Longer documents get lower inclusion odds, by the square root of their
    length, so that a source's words come from more documents. The random
    numbers follow from id, text and `seed`: reruns agree, and repeated rows are
    taken or left together. A null source is a source of its own; a null or
    empty text has no words and is never part of the sampled share. Columns of
    `docs` with the names added here are replaced.
    """
    added = ("size", "source_size", "target", "copies")
    source, size = F.coalesce(F.concat(F.lit("="), source_col), F.lit("")), word_count(F.col(text_col))
    random = uniform(F.col(id_col), F.xxhash64(text_col), seed=seed)
    ranked = docs.drop(*(c for c in added if c not in (id_col, text_col, source_col))).withColumns(
        {"size": size, "_key": source}).withColumn("_odds", random / (1 - random) * F.sqrt("size"))
    narrow = saved(ranked.select("_key", "size", "_odds", F.col(source_col).alias("source")), "mix-sizes")
    sizes = narrow.groupBy("_key", "source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, weights, most), "mix-targets").withColumn(
        "_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("_whole", F.floor(ratio + 1e-9).cast("int")).withColumn(
        "_need", F.greatest(F.col("target") - F.col("_whole") * F.col("source_size"), F.lit(0.0)))
    plan = saved(choose_long(narrow, plan), "mix-long")

    # Pareto rank with the source's share f as common odds, mapped to 0..1
    share = F.least(F.greatest(F.col("_need") / F.greatest("_rest", F.lit(1.0)), F.lit(1e-9)), F.lit(1 - 1e-9))
    plan = plan.withColumn("_scale", (1 - share) / share)
    rank = F.col("_odds") * F.col("_scale")
    rank = rank / (1 + rank)
    long = F.col("size") > LONG * F.col("target")
    placed = narrow.where("size > 0").join(small(plan), "_key").where(~long).select(
        "_key", "size", "_need", rank.alias("_rank")).withColumn("_step", F.floor(F.col("_rank") * STEPS))
    steps = placed.groupBy("_key", "_need", "_step").agg(F.sum("size").alias("_words"))
    upto = F.sum("_words").over(Window.partitionBy("_key").orderBy("_step"))
    edge = steps.withColumn("_before", upto - F.col("_words")).where(
        (F.col("_before") <= F.col("_need")) & (F.col("_before") + F.col("_words") > F.col("_need")))
    # only the rows of the one step where a source's target is met are put in order
    last = placed.join(small(edge.select("_key", "_step", "_before")), ["_key", "_step"]).groupBy(
        "_key", "_step", "_before", "_need", "_rank").agg(F.sum("size").alias("_words"))
    upto = F.col("_before") + F.sum("_words").over(Window.partitionBy("_key").orderBy("_rank"))
    cuts = last.withColumn("_upto", upto).groupBy("_key", "_need").agg(
        F.max(F.when(F.col("_upto") <= F.col("_need"), F.struct("_upto", "_rank"))).alias("_last"),
        F.first("_before").alias("_before"), (F.first("_step") / STEPS).alias("_from"))
    cuts = cuts.select("_key", F.coalesce("_last._rank", F.col("_from") - 1e-15).alias("_cut"),
                       (F.col("_need") - F.coalesce("_last._upto", "_before")).alias("_gap"))
    # the words still missing come from one more document, the one whose size fits best
    fits = placed.join(small(cuts), "_key").where((F.col("_rank") > F.col("_cut")) & (F.col("size") < 2 * F.col("_gap")))
    fits = fits.groupBy("_key").agg(F.min_by("_rank", F.struct(F.abs(F.col("size") - F.col("_gap")), "_rank")).alias("_extra"))
    cuts = cuts.drop("_gap").join(fits, "_key", "left")
    plan = saved(plan.join(cuts, "_key", "left"), "mix-plan")

    # one row per source
    mixed = ranked.join(small(plan), "_key", "left")
    chosen = F.when(long, F.array_contains("_long", F.col("_odds"))).otherwise((rank <= F.coalesce("_cut", F.lit(1.0))) | F.coalesce(rank == F.col("_extra"), F.lit(False)))
    extra = (F.col("size") > 0) & (long | (F.col("_need") > 0)) & chosen
    return mixed.withColumn("copies", F.col("_whole") + extra.cast("int")).drop(
        "_key", "_odds", "_whole", "_need", "_scale", "_cut", "_extra", "_long", "_rest")
