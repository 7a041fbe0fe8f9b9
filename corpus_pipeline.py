"""Prepares the `documents` table of a data set for training, stage by stage.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written before the next stage reads it. All but the last return the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import corpus_table, saved
from strata.llm.decontaminate import without_leaks
from strata.llm.jaccard import one_per_group
from strata.llm.mixing import mix_sources
from strata.llm.sharding import assign_shards
from strata.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    model = train_toxicity(docs, corpus_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model, keep_text=True).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with a Jaccard similarity of 0.8 or more on 5-word shingles."""
    return one_per_group(docs, n=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, corpus_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The shard and slot of every row."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table; returns the last one's result."""
    docs = corpus_table(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
