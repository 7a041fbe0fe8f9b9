"""Quality rules: word and line counts, and a log-likelihood ratio on hashed n-grams.

Unigrams and bigrams of words and symbol runs fall into a fixed number of
buckets. One multinomial over the buckets is estimated from trusted documents,
one from the whole corpus. A document's score is the mean log-ratio of its
n-grams, so length does not matter; a fixed threshold decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved, small

WORD = r"[^\x20\x09-\x0D]+"
TOKEN = r"\p{L}+|\p{N}+|[^\p{L}\p{N}\s]+"
BUCKETS = 8_192


def bound(value: Column, use) -> Column:
    """`use(value)` with `value` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(text: Column, width: int = 3) -> Column:
    """Number of words inside windows of `width` words that the text has twice or more."""
    hashes = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bound(placed, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]),
            x["h"] == F.get(s, i - 1)["h"], x["h"] == F.get(s, i + 1)["h"], F.lit(False))))
        return F.size(F.array_distinct(F.flatten(F.transform(
            twice, lambda x: F.array(*(x["i"] + k for k in range(width)))))))

    windows = bound(hashes, lambda h: F.when(F.size(h) >= width, F.transform(
        F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(width))))))
    count = bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)))
    return F.coalesce(count, F.lit(0)).cast("long")


def text_rules(text: Column) -> dict[str, Column]:
    """Counts on which simple quality rules rest; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "n_words": F.regexp_count(text, F.lit(WORD)).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(text),
    }


def ngram_buckets(text: Column) -> Column:
    """The buckets of the text's unigrams and bigrams, repeats included."""
    hashes = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0)), lambda w: F.xxhash64(w))
    both = bound(hashes, lambda h: F.concat(h, F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1)))))
    return F.transform(both, lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int"))


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row with `_ratios`: for each bucket, the log of its share among the
    trusted documents (those whose id is in `trusted`) over its share in all
    documents, each with one imagined n-gram per bucket."""
    ids = small(trusted.select(F.col(id_col).alias("_id")).where("_id is not null").distinct().withColumn("_trusted", F.lit(1)))
    grams = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(ids, "_id", "left").select(
        F.coalesce("_trusted", F.lit(0)).alias("t"), F.explode(ngram_buckets(F.col("_text"))).alias("bucket"))
    counts = saved(grams.groupBy("bucket").agg(F.sum("t").alias("good"), F.count("*").alias("all")), "ngram-ratios")
    total = counts.agg(F.coalesce(F.sum("good"), F.lit(0)).alias("g"), F.coalesce(F.sum("all"), F.lit(0)).alias("a")).first()
    ratio = F.log((F.coalesce("good", F.lit(0)) + 1) / (total.g + BUCKETS)) - F.log(
        (F.coalesce("all", F.lit(0)) + 1) / (total.a + BUCKETS))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    rows = every.select(F.struct("bucket", ratio.alias("r")).alias("x"))
    in_order = F.transform(F.sort_array(F.collect_list("x")), lambda x: x["r"].cast("float"))  # BUCKETS values
    return saved(rows.agg(in_order.alias("_ratios")).withColumn("_model", F.lit(1)), "ngram-model")


def score_quality(docs: DataFrame, trusted: DataFrame, threshold: float = -0.3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """`docs` with the counts of `text_rules`, `quality` (mean log-ratio, 0 for a
    text without n-grams), `base_failed` (under 50 words, or over half of them in
    repeated windows) and `kept` (no failure and `quality` of `threshold` or
    more). Every row is judged by itself, repeated ones alike; without trusted
    documents all ratios are near 0. Existing columns with these names are replaced."""
    ratios = log_ratios(docs, trusted, id_col, text_col)
    score = bound(F.struct(ngram_buckets(F.col(text_col)).alias("b"), F.col("_ratios").alias("r")), lambda g: F.aggregate(
        g["b"], F.lit(0.0), lambda total, x: total + F.get(g["r"], x)) / F.greatest(F.size(g["b"]), F.lit(1)))
    # every row meets the one row of the model, of fixed size
    scored = docs.withColumn("_model", F.lit(1)).join(F.broadcast(ratios), "_model").withColumn("quality", score)
    scored = scored.drop("_model", "_ratios").withColumns(text_rules(F.col(text_col)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= threshold))
