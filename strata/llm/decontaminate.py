"""Benchmark decontamination by template canonicalisation.

Numbers, names and units are replaced by typed placeholders, so a question that
was only given new values keeps its template. Windows of template words are
hashed and joined with the benchmark's windows. Each occurrence of an item then
has to be consistent in its slots: wherever the item repeats a value, the document
must repeat one too. Windows that are copied with their values need no such test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved, small

# a number, or a word with the sentence end that may follow it
TOKEN = r"\p{N}+(?:[.,]\p{N}+)*|\p{L}+[.!?]?"
# units of measure and money that may follow a number
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "g", "kg", "gram",
         "grams", "pound", "pounds", "ton", "tons", "ml", "l", "litre", "litres", "liter", "liters", "second", "seconds",
         "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
         "cent", "cents", "dollar", "dollars", "euro", "euros", "percent", "degrees")


SHORTEST = 4  # items of fewer words are everyday phrases


def template_tokens(text: Column) -> Column:
    """The words of `text` as structs of `word` (template word) and `slot` (the
    value a placeholder stands for, else null). A name is a capitalised word
    inside a sentence."""
    raw = F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))

    def ends(t: Column) -> Column:
        return t.endswith(".") | t.endswith("!") | t.endswith("?")

    read = F.transform(raw, lambda t: F.struct(t.alias("t"), F.lower(F.when(ends(t), F.left(t, F.length(t) - 1)).otherwise(t)).alias("w")))

    def canonical(token: Column, i: Column, tokens: Column) -> Column:
        t, word = token["t"], token["w"]
        before = F.get(tokens, i - 1)["t"]
        number = F.ascii(t).between(48, 57)
        unit = F.ascii(before).between(48, 57) & word.isin(*UNITS)
        name = (F.left(t, F.lit(1)) != F.left(word, F.lit(1))) & (F.length(word) > 1) & ~ends(before)
        kind = F.when(number, "<number>").when(unit, "<unit>").when(name, "<name>")
        return F.struct(kind.alias("kind"), word.alias("w"))

    kinds = F.transform(F.array(read), lambda tokens: F.transform(tokens, lambda t, i: canonical(t, i, tokens)))[0]
    return F.transform(kinds, lambda k: F.struct(F.coalesce(k["kind"], k["w"]).alias("word"), F.when(k["kind"].isNotNull(), k["w"]).alias("slot")))


def _windows(tokens: Column, widths: Sequence[int], made) -> Column:
    """`made(hashes, slots, at, width)` for every window of template words of each of `widths`.
    Lambda parameters hold what is used repeatedly, since Spark would work it out each time."""
    def of_width(b: Column, width: int) -> Column:
        at = F.transform(F.sequence(F.lit(0), F.size(b["h"]) - width), lambda at: made(b["h"], b["s"], at, width))
        return F.when(F.size(b["h"]) >= width, at).otherwise(F.array())

    def within(t: Column) -> Column:
        both = F.struct(F.transform(t, lambda token: F.xxhash64(token["word"])).alias("h"), t.getField("slot").alias("s"))
        return F.transform(F.array(both), lambda b: F.concat(*(of_width(b, n) for n in widths)))[0]

    return F.transform(F.array(tokens), within)[0]


def _hash(hashes: Column, at: Column, width: int) -> Column:
    return F.xxhash64(*(F.get(hashes, at + k) for k in range(width)))


def template_windows(tokens: Column, widths: Sequence[int]) -> Column:
    """Every window of template words of each of `widths`: `at`, `width`, `hash`, and the `slots` in it."""
    return _windows(tokens, widths, lambda h, s, at, width: F.struct(
        at.alias("at"), F.lit(width).alias("width"), _hash(h, at, width).alias("hash"),
        F.filter(F.slice(s, at + 1, width), lambda x: x.isNotNull()).alias("slots")))


def suspects(docs: DataFrame, items: DataFrame, widths: list[int]) -> DataFrame:
    """The columns `_id`, `text_hash` and `_text` of the documents that share a window with the benchmark.

    Windows are only hashed here. Their slots take far longer to gather, and few documents need them."""
    hashes = _windows(template_tokens(F.col("_text")), widths, lambda h, _, at, width: _hash(h, at, width))
    key = F.xxhash64("_id", "text_hash").alias("_key")
    found = docs.select(key, F.explode(hashes).alias("hash")).join(small(items.select("hash").distinct()), "hash", "left_semi")
    found = saved(found.select("_key").distinct(), "benchmark-suspects")
    return docs.withColumn("_key", key).join(small(found), "_key", "left_semi").drop("_key")


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 8, coverage: float = 0.5, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Documents that hold benchmark items, possibly with other numbers, names or units.

    An item is found in a document if at least `coverage` of its windows occur
    there, as they are or in an occurrence that gives each value of the item one
    value. Windows of placeholders alone only count beside others. An item of 4 to
    `width` - 1 words is one window, which has to occur with its own values; shorter
    items are not searched. Returns one row per document and item: the
    id, `text_hash` (xxhash64 of the text), `item_id`, `coverage` and
    `new_values`, whether any window occurs with other values only. Null and empty texts match nothing;
    repeated rows give one result; null ids are kept apart by their text. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").alias("item_id"), template_tokens(F.col("text")).alias("_t")).distinct()
    short = F.size("_t").between(SHORTEST, width - 1)
    sizes = [r["n"] for r in items.where(short).select(F.size("_t").alias("n")).distinct().collect()]  # a few numbers below `width`
    cut = F.when(F.size("_t") >= width, template_windows(F.col("_t"), [width]))
    for n in sizes:
        cut = cut.when(F.size("_t") == n, template_windows(F.col("_t"), [n]))
    items = items.select("item_id", F.explode(cut).alias("w"))
    items = saved(items.select("item_id", "w.at", "w.hash", F.col("w.slots").alias("item_slots")), "benchmark-windows")
    totals = items.groupBy("item_id").agg(F.countDistinct("at").alias("windows"))

    widths = [width, *sorted(sizes)]
    docs = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("_text"))
    windows = suspects(docs, items, widths).select("_id", "text_hash", template_tokens(F.col("_text")).alias("_t"))
    windows = windows.select("_id", "text_hash", F.explode(template_windows(F.col("_t"), widths)).alias("w"))
    hits = windows.select("_id", "text_hash", F.col("w.at").alias("doc_at"), "w.width", "w.hash", "w.slots").join(small(items), "hash")
    # windows of one occurrence are as far apart in the document as in the item
    place = ["_id", "text_hash", "item_id"]
    pairs = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc"))
    found = hits.groupBy(*place, (F.col("doc_at") - F.col("at")).alias("shift")).agg(
        F.collect_set(F.struct("at", "doc_at", (F.col("item_slots") == F.col("slots")).alias("exact"))).alias("held"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("values"),
        F.max((F.col("width") == width) & (F.size("slots") < width)).alias("worded"))
    consistent = F.col("worded") & (F.size(F.array_distinct(F.col("values.item"))) == F.size("values"))
    found = found.select(*place, F.explode(F.filter("held", lambda w: w["exact"] | consistent)).alias("w"))
    # a window of the document stands for one of the item, also where the item resembles itself
    found = found.groupBy(*place).agg(
        F.least(F.countDistinct("w.at"), F.countDistinct("w.doc_at")).alias("matched"), F.countDistinct("w.at").alias("all"),
        F.countDistinct(F.when(F.col("w.exact"), F.col("w.at"))).alias("exact"))
    share = F.col("matched") / F.col("windows")
    return found.join(small(totals), "item_id").where(share >= coverage).select(
        F.col("_id").alias(id_col), "text_hash", "item_id", share.alias("coverage"), (F.col("exact") < F.col("all")).alias("new_values"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """`docs` without the documents that `find_leaks` finds."""
    leaks = find_leaks(docs, benchmark, id_col=id_col, text_col=text_col, **settings)
    leaks = saved(leaks.select(F.xxhash64(id_col, "text_hash").alias("_key")).distinct(), "leaks")
    keyed = docs.withColumn("_key", F.xxhash64(id_col, F.xxhash64(text_col)))
    return keyed.join(small(leaks), "_key", "left_anti").select(docs.columns)
