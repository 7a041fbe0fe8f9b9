"""Named corpus queries: each applies one operator, with production settings,
to a whole table of a data set. Functions take (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.collocations import mine_collocations
from strata.llm.common import corpus_table
from strata.llm.decontaminate import find_leaks
from strata.llm.jaccard import jaccard_components
from strata.llm.licenses import scan_licenses
from strata.llm.line_templates import drop_recurring_lines
from strata.llm.masked_lm import score_documents
from strata.llm.mixing import mix_sources
from strata.llm.quality import score_quality
from strata.llm.secrets import scan_secrets
from strata.llm.sharding import assign_shards
from strata.llm.token_counts import count_tokens
from strata.llm.toxicity import score_toxicity, train_toxicity
from strata.llm.whitening import fit_whitening, identity_error, whiten


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.85 or more on 4-word shingles, with their groups."""
    found = jaccard_components(corpus_table(spark, data_dir), n=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document. One fifth of the ids, by checksum, is held out from training."""
    docs = corpus_table(spark, data_dir).select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = corpus_table(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources weighted 5, 2, 1 takes."""
    mixed = mix_sources(corpus_table(spark, data_dir), weights=(5, 2, 1), most=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts, with copies and documents that share lines kept together."""
    placed = assign_shards(corpus_table(spark, data_dir), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, as it stands or with other values."""
    leaks = find_leaks(corpus_table(spark, data_dir), corpus_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "coverage", "new_values")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and a keep-or-drop verdict for every document, with documents labelled good as the trusted ones."""
    trusted = corpus_table(spark, data_dir, "labels").where("quality = 1")
    scored = score_quality(corpus_table(spark, data_dir).select("doc_id", "text"), trusted)
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "quality")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(corpus_table(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, as counts per pattern and as offsets."""
    found = scan_secrets(corpus_table(spark, data_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    counts = {f"n_{kind}": F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
              for kind in ("assign", "access", "hex")}
    return found.select("doc_id", *(c.alias(n) for n, c in counts.items()),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a network trained on the corpus predicts every word of every document."""
    return score_documents(corpus_table(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(corpus_table(spark, data_dir)).select("doc_id", "n_lines", "n_dropped", "text")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 word pairs and triples of each language that stand together most exclusively."""
    return mine_collocations(corpus_table(spark, data_dir), least=10, top=2000)


def token_counts(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Tokens of every document, by a tokenizer file in the folder that TOKENIZER_DIR names."""
    counted = count_tokens(corpus_table(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), budget=512)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"), "n_fitting")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row each."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    model = fit_whitening(vectors, most=32)
    error = identity_error(vectors, model)
    explained = F.array(*[F.lit(float(e / model.variance)) for e in model.eigenvalues])
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       F.col("value").alias("whitened"), F.get(explained, F.col("at")).cast("double").alias("explained"),
                       F.lit(error).alias("identity_error"))
