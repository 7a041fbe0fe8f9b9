"""Line deduplication with a tree of line templates.

Lines are sorted into leaves by their number of words and their first words, as log
parsers do. Within a leaf, a word that most lines have at the same place is fixed; any
other place is a variable field. Lines of one leaf with the same fixed words share a
template. A template that documents fill in differently is boilerplate and is dropped
from all of them. A line that documents repeat word for word stays in one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved, small


def _leaf(words: Column, depth: int) -> Column:
    """Lines with as many words and the same first ones; words with a digit count as equal."""
    return F.xxhash64(F.size(words), F.transform(F.slice(words, 1, depth), lambda w: F.when(w.rlike("[0-9]"), "0").otherwise(w)))


def drop_recurring_lines(docs: DataFrame, min_docs: int = 3, depth: int = 3, common: float = 0.5, fixed: float = 0.6,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the lines that recur across documents.

    A leaf is named by the word count and the first `depth` words. A word is fixed
    where more than a share `common` of the leaf's lines have it. A template needs a
    share `fixed` of fixed words, and `min_docs` documents that fill it in differently.
    Any other line that two or more documents hold stays in one of them, as do all lines
    of `depth` words or fewer. Adds `n_lines` and `n_dropped`. Equal texts count as one
    document and are treated alike. Null texts stay null, with no lines; blank lines stay.
    Words are separated by blanks. Existing columns with these names are replaced.
    """
    texts = docs.select(F.xxhash64(text_col).alias("_doc"), F.posexplode(F.split(text_col, "\n")).alias("_line", "_content"))
    texts = texts.select("_doc", "_line", F.trim("_content").alias("_content")).where("_content != ''")
    split = texts.select("_doc", "_line", F.xxhash64("_content").alias("_whole"), F.split("_content", " ").alias("_words"))
    lines = saved(split.select("_doc", "_line", "_whole", F.when(F.size("_words") > depth, _leaf(F.col("_words"), depth)).alias("_leaf")), "lines")

    # copies of a line are one filling, held by the first of its documents
    fillings = saved(lines.groupBy("_whole").agg(F.min("_doc").alias("_first"), F.max("_doc").alias("_last"), F.first("_leaf").alias("_leaf"),
                                                 F.count("*").alias("_n")), "line-fillings")
    repeated = fillings.where("_first != _last").select("_whole", "_first")
    leaves = fillings.where("_leaf is not null").groupBy("_leaf").agg(
        F.count("*").alias("_fillings"), F.min("_first").alias("_a"), F.max("_first").alias("_b"), F.sum("_n").alias("_lines"))
    leaves = saved(leaves.where((F.col("_fillings") >= min_docs) & (F.col("_a") != F.col("_b"))).select("_leaf", "_lines"), "line-leaves")

    # only words of lines in leaves with several fillings are compared
    words = split.where(F.size("_words") > depth).withColumn("_leaf", _leaf(F.col("_words"), depth))
    held = saved(words.join(small(leaves), "_leaf").select("_leaf", "_lines", "_doc", "_line", "_whole", F.transform(
        "_words", lambda w: F.hash(w)).alias("_words")), "line-words")
    places = held.select("_leaf", "_lines", F.posexplode("_words").alias("_at", "_word")).groupBy("_leaf", "_lines", "_at", "_word").count()
    known = places.where(F.col("count") > common * F.col("_lines")).groupBy("_leaf").agg(
        F.map_from_entries(F.collect_list(F.struct("_at", "_word"))).alias("_known"))  # one word for each place at most
    fields = F.transform("_words", lambda w, i: F.coalesce(F.try_element_at("_known", i) == w, F.lit(False)))
    templates = held.join(small(known), "_leaf").select("_doc", "_line", "_whole", "_leaf", fields.alias("_fields"))
    full = F.size(F.filter("_fields", lambda f: f)) >= fixed * F.size("_fields")
    # fixed places tell templates of a leaf apart, since each has one word only
    templates = saved(templates.where(full).select("_doc", "_line", "_whole", F.xxhash64("_leaf", "_fields").alias("_template")), "line-templates")
    filled = templates.groupBy("_template", "_whole").agg(F.min("_doc").alias("_first")).select("_template", "_first").distinct()
    boilerplate = filled.groupBy("_template").count().where(F.col("count") >= min_docs).select("_template")

    again = lines.join(repeated, "_whole").where("_doc != _first").select("_doc", "_line")
    dropped = again.unionByName(templates.join(boilerplate, "_template").select("_doc", "_line"))
    dropped = dropped.groupBy("_doc").agg(F.collect_set("_line").alias("_dropped"))
    found = docs.withColumn("_doc", F.xxhash64(text_col)).join(dropped, "_doc", "left")
    found = found.withColumn("_dropped", F.coalesce("_dropped", F.array().cast("array<int>")))
    kept = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("_dropped", i))
    return found.withColumns({
        "n_lines": F.coalesce(F.size(F.split(F.col(text_col), "\n")), F.lit(0)),
        "n_dropped": F.size("_dropped"),
        text_col: F.when(F.size("_dropped") > 0, F.array_join(kept, "\n")).otherwise(F.col(text_col)),
    }).drop("_doc", "_dropped")
