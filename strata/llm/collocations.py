"""Phrase collocation mining: words that stand together far more often than apart.

Only the longest windows are counted: each word with the two after it, padded at
the end of a piece of text. Sums over ever shorter prefixes of these windows (a
ROLLUP) give the counts of pairs, of words and of everything, so that no shorter
phrase is ever cut out of a text or counted by itself.

A window that ends in a rare word is of use for its prefix alone. It joins the
other such windows as soon as its own count is known, which keeps the sums small.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import saved

HELD = 12 << 20  # bytes of text that a task holds before it counts their windows
SCALE = 1_000_000  # scores are whole millionths
SALTS = 64
STOP = b"."
# lower-cases A-Z, and makes every character that ends a piece a stop
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 9 * STOP)
WINDOWS = pa.schema([("lang", pa.string()), ("pair", pa.string()), ("next", pa.string()), ("n", pa.int64())])


def windows_of(text: bytes, lang: str) -> pa.RecordBatch:
    """How often each window of three words occurs in `text`, whose pieces end with a stop."""
    words = pc.ascii_split_whitespace(pa.array([text.replace(STOP, b" . ").strip()], pa.large_string())).flatten().dictionary_encode()
    stop = words.dictionary.index(STOP.decode()).as_py()
    w1 = words.indices.to_numpy()
    w2 = np.append(w1[1:], stop)
    w3 = np.where(w2 == stop, stop, np.append(w2[1:], stop))
    counts = pa.table({"w1": w1, "w2": w2, "w3": w3}).filter(pa.array(w1 != stop)).group_by(["w1", "w2", "w3"], use_threads=False)
    # neighbours that begin alike take far less room when Spark compresses them
    counts = counts.aggregate([([], "count_all")]).sort_by([("w1", "ascending"), ("w2", "ascending")]).combine_chunks()
    names = pc.if_else(pc.equal(words.dictionary, STOP.decode()), "", words.dictionary)
    w1, w2, w3 = (names.take(counts[w].combine_chunks()).cast(pa.string()) for w in ("w1", "w2", "w3"))
    columns = [pa.repeat(lang, len(counts)), pc.binary_join_element_wise(w1, w2, " "), w3, counts["count_all"].combine_chunks()]
    return pa.RecordBatch.from_arrays(columns, schema=WINDOWS)


def count_windows(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each window of three words occurs per language, as partial counts.
    A window is a `pair` of words and the `next` one; words after the end of a piece are empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[lang].append(text.translate(FOLD))
                size += len(text)
                if size >= HELD:
                    yield from (windows_of(STOP.join([*texts, b""]), of) for of, texts in held.items())
                    held.clear()
                    size = 0
        yield from (windows_of(STOP.join([*texts, b""]), of) for of, texts in held.items())

    source = docs.select(F.coalesce(F.col(lang_col), F.lit("und")), F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    return source.mapInArrow(count, "lang string, pair string, next string, n long")


def phrase_counts(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """`lang`, `size`, `phrase` and `n` of every phrase of up to three words that
    occurs at least `least` times; the row of size 0 counts all words of its language."""
    n, keys = F.sum("n").alias("n"), ["lang", "pair", "next"]
    # every window with the same pair is in one partition, so their sums need no further shuffle
    longest = count_windows(docs, text_col, lang_col).repartition("lang", "pair").groupBy(*keys).agg(n)
    # each window counts for its pair (which has no next word), and for itself if it is frequent
    ends = F.when((F.col("n") >= least) & (F.col("next") != ""), F.array(F.lit(""), "next")).otherwise(F.array(F.lit("")))
    pairs = longest.select("lang", "pair", F.explode(ends).alias("next"), "n").groupBy(*keys).agg(n)
    # a rare pair is of use for its first word alone
    first = F.substring_index("pair", " ", 1)
    pairs = pairs.withColumn("pair", F.when(F.col("n") >= least, F.col("pair")).otherwise(F.concat(first, F.lit(" "))))
    pairs = saved(pairs.groupBy(*keys).agg(n), "phrase-windows")
    split = pairs.where("next = ''").select("lang", first.alias("w1"), F.substring_index("pair", " ", -1).alias("w2"), "n")
    shorter = docs.sparkSession.sql("""
        SELECT lang, CAST(2 - grouping(w1) - grouping(w2) AS INT) AS size, w1, w2, sum(n) AS n
        FROM {split} GROUP BY lang, ROLLUP(w1, w2)""", split=split)
    shorter = shorter.where((F.col("size") == 0) | (F.col("n") >= least) & ((F.col("size") == 1) | (F.col("w2") != "")))
    triples = pairs.where("next != ''").select("lang", F.lit(3).alias("size"), F.concat_ws(" ", "pair", "next").alias("phrase"), "n")
    return triples.unionByName(shorter.select("lang", "size", F.concat_ws(" ", "w1", "w2").alias("phrase"), "n"))


def _part(first: int, count: int) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def mine_collocations(docs: DataFrame, least: int = 10, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The `top` phrases of two or three words of every language, best first.

    A phrase that occurs `a` times is cut in two parts that occur `l` and `r`
    times; its score is a * a / (l * r) in whole millionths, at the cut where that
    is lowest (the first such cut). Phrases need `least` occurrences. One that
    stands inside a longer phrase at least half of the time is left out.

    ASCII letters count in lower case. `.,;:!?` and line ends separate pieces, and
    no phrase crosses them. Rows without a language count as `und`; null and empty
    texts hold no words; repeated rows count repeatedly; other columns are ignored.
    """
    counts = saved(phrase_counts(docs, least, text_col, lang_col), "phrase-counts")
    found = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    longer = found.where("size = 3").select("lang", F.explode(F.array(_part(1, 2), _part(2, 2))).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    kept = found.join(longer, ["lang", "phrase"], "left").where(F.col("inside").isNull() | (100 * F.col("inside") < 50 * F.col("a")))

    cuts = kept.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size")).alias("right"))
    for part, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(SCALE).cast("decimal(7,0)"), exact["l"] * exact["r"])
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = worst.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # a language may hold nearly all phrases: the best of each part first, then the best of those
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
