"""License scans: phrases, and an exact set-similarity join of blocks of lines with notices.

A block is a line with the next ones, since notices are often wrapped. It matches a
notice if it holds at least a given share of the notice's words. Words are put in one global order, rarest in the corpus first. Two sets
with the needed overlap then share a word among the first few of each (prefix
filter), the line must be long enough (length filter), and enough words must
follow the shared one (positional filter). What passes is counted exactly.
"""

from __future__ import annotations

import re
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved

BLOCK = 3  # lines
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# phrases that name a license, with its label
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# usual wording of license notices, with the label of each
NOTICES = (
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by nd 4 0", "cc-by-nd"),
    ("gnu general public license version 2", "gpl-2.0"),
    ("gnu general public license version 3", "gpl-3.0"),
    ("gnu lesser general public license", "lgpl"),
    ("mozilla public license version 2 0", "mpl-2.0"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("all rights reserved", "all-rights-reserved"),
)


def words(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.translate(w, UPPER, LOWER))


def matching_notices(docs: DataFrame, notices=NOTICES, containment: float = 0.9, text_col: str = "text") -> DataFrame:
    """`text_hash` (xxhash64 of the text), `label` and `share` for every notice
    of which a block of the text holds `containment` or more of the words."""
    spark = docs.sparkSession
    sets = [(i, label, sorted(set(notice.split()))) for i, (notice, label) in enumerate(notices)]
    needed = {i: ceil(containment * len(s) - 1e-9) for i, _, s in sets}
    vocabulary = F.array(*(F.lit(w) for w in sorted({w for _, _, s in sets for w in s})))
    # a match lacks so few words of a notice that it holds one of its longest
    longest = {w for i, _, s in sets for w in sorted(s, key=lambda w: (-len(w), w))[:len(s) - needed[i] + 1]}
    likely = "(?i)" + "|".join(sorted(map(re.escape, longest)))
    split = docs.where(F.col(text_col).rlike(likely)).select(F.xxhash64(text_col).alias("text_hash"), F.split(text_col, "\n").alias("lines"))
    blocks = F.transform("lines", lambda _, i: F.array_join(F.slice("lines", i + 1, BLOCK), " "))
    lines = split.select("text_hash", F.explode(blocks).alias("line")).where(F.col("line").rlike(likely))
    # only words of notices can be in an overlap
    blocks = lines.select("text_hash", F.array_intersect(words(F.col("line")), vocabulary).alias("held"))
    blocks = saved(blocks.where(F.size("held") >= min(needed.values())).distinct(), "license-lines")
    counts = blocks.select(F.explode("held").alias("word")).groupBy("word").count().collect()  # words of notices only
    seen = {r["word"]: r["count"] for r in counts}
    place = {w: i for i, w in enumerate(sorted({w for _, _, s in sets for w in s}, key=lambda w: (seen.get(w, 0), w)))}
    firsts = [(i, label, len(s), needed[i], s, place[w], at) for i, label, s in sets
              for at, w in enumerate(sorted(s, key=place.get)) if at <= len(s) - needed[i]]
    firsts = spark.createDataFrame(
        firsts, "notice int, label string, size int, needed int, words array<string>, place int, notice_at int")
    order = F.create_map(*(F.lit(x) for item in place.items() for x in item))
    placed = blocks.withColumn("places", F.array_sort(F.transform("held", lambda w: F.element_at(order, w))))
    keyed = placed.select("text_hash", "held", F.posexplode("places").alias("at", "place"))
    found = keyed.join(F.broadcast(firsts), "place").where(  # the notices given by the caller
        (F.size("held") >= F.col("needed"))
        & (F.least(F.size("held") - F.col("at"), F.col("size") - F.col("notice_at")) >= F.col("needed") - F.col("notice_at")))
    share = F.size(F.array_intersect("held", "words")) / F.col("size")
    return found.withColumn("share", share).where(share >= containment - 1e-9).groupBy("text_hash", "label").agg(
        F.max("share").alias("share"))


def scan_licenses(docs: DataFrame, phrases=None, notices=NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The license phrases and notices in every text.

    Returns one row per row of `docs`: the id, `n_words`, `n_base` (places where a
    phrase's words follow each other), `first_word` and `last_word` (smallest and
    largest such place, in words from 0), `base_labels` and `labels` (with those
    of notices), and `score`: 1 with a phrase, else the best share of a notice.
    A null text counts as empty; repeated rows are scanned alike. Other columns
    are ignored.
    """
    phrases = phrases or PHRASES
    text, gap = F.coalesce(text_col, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    likely = text.rlike("(?i)" + "|".join(gap.join(p.split()) for p in phrases))

    def starts(found: Column, phrase: list[str], label: str) -> Column:
        here = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: F.coalesce(
            reduce(and_, (F.get(found, i + k) == w for k, w in enumerate(phrase))), F.lit(False)))
        return F.transform(here, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))

    def places(found: Column) -> Column:
        return F.concat(*(starts(found, phrase.split(), label) for phrase, label in phrases.items()))

    hits = F.when(likely, F.get(F.transform(F.array(words(text)), places), F.lit(0)))
    rows = docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_hash"),
                       F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                       F.coalesce(hits, F.array()).alias("hits"))
    more = matching_notices(docs, notices, text_col=text_col).groupBy("text_hash").agg(
        F.collect_set("label").alias("more"), F.max("share").alias("share"))
    base = F.array_distinct("hits.label")
    joined = rows.join(more, "text_hash", "left")
    return joined.select(
        id_col, "n_words", F.size("hits").cast("long").alias("n_base"), F.array_min("hits.at").cast("long").alias("first_word"),
        F.array_max("hits.at").cast("long").alias("last_word"), F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("more", F.array()))), ",").alias("labels"),
        F.when(F.size("hits") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
