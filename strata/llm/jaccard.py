"""Exact Jaccard join of documents on word n-grams, by vertical partitioning.

The n-grams have one global order (that of their 64-bit hashes). It is cut into
fragments, and a document's set falls into one piece per fragment:

1. Candidates. Two sets that meet the threshold differ in at most k n-grams, so
   of more than k fragments all but k have the same piece in both. Documents
   that share a piece meet in the group of that piece's smallest holder, unless
   they share fewer pieces with others than a link needs.
2. Counting. Within a group, blocks of documents are compared fragment by
   fragment: each fragment gives a partial overlap for every pair, and the
   partial overlaps are summed per pair. The sum decides exactly.

Equal sets are collapsed to one representative first. A large group is cut
into blocks, so no task holds more than two blocks, and only a block's spanning
links and link counts leave a task, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import saved
from strata.llm.components import components

BLOCK = 512  # documents on each side of one comparison
FRAGMENT = 8192  # n-grams of the global order that are compared at a time
CLASS_RATIO = 0.65  # documents are sorted into size classes, each this much of the next
HOT_SHARE = 10_000  # a set held by at least one in so many documents is collapsed before any shuffle
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_sets(texts: list[bytes | None], n: int) -> list[np.ndarray]:
    """Each text's distinct word n-grams as sorted 64-bit hashes. Words are split
    at ASCII white space, with A-Z in lower case; a text of fewer than n words
    has its whole word sequence as its only member, one without words none."""
    words = [(t or b"").lower().split() for t in texts]
    flat = [w for ws in words for w in ws]
    if not flat:
        return [np.empty(0, np.uint64) for _ in texts]
    hashed = pd.util.hash_array(np.array(flat, dtype=object), categorize=True)
    out, start = [], 0
    for ws in words:
        h, start = hashed[start:start + len(ws)], start + len(ws)
        m = min(n, len(h))
        gram = np.full(max(0, len(h) - m + 1) if m else 0, m, np.uint64)
        for i in range(m):
            gram = _mixed(gram * _MIX + h[i:i + len(gram)])
        out.append(np.unique(gram))
    return out


def set_id(grams: np.ndarray) -> int:
    """A 64-bit id of a whole set, as a signed long."""
    if not len(grams):
        return 0
    total = _mixed(grams + _MIX).sum(dtype=np.uint64)
    return int(_mixed(np.array([total ^ np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def size_class(size: int) -> int:
    return int(np.floor(np.log(size) / -np.log(CLASS_RATIO) + 1e-9))


def class_limit(c: int) -> int:
    """The largest set size in class `c`."""
    top = int(CLASS_RATIO ** -(c + 1)) + 2
    while size_class(top) > c:
        top -= 1
    return top


def piece_signatures(grams: np.ndarray, percent: int) -> tuple[list[np.ndarray], list[int]]:
    """Hashes of the set's pieces, and how many of them any set with a Jaccard
    similarity of `percent` or more shares at least.

    Pairs are looked up in the size class of the larger set, so there is a list
    for the set's own class and one for the next if a partner there can be close
    enough. Linked sets differ in at most k pieces, so all but k of a set's
    filled pieces are in both. Empty pieces say little; they are left out if
    more than k others remain.
    """
    size, hashes, needs = len(grams), [], []
    own = size_class(size) if size else 0
    for c in (own, own + 1) if size else ():
        if c > own and 100 * size < percent * (class_limit(own) + 1):
            continue
        k = 2 * class_limit(c) * (100 - percent) // (100 + percent)
        parts = k + 1 + k // 4
        part = (((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
        counts, sums = np.bincount(part, minlength=parts), np.zeros(parts, np.uint64)
        np.add.at(sums, part, _mixed(grams + _MIX))
        tag = np.arange(parts, dtype=np.uint64) + np.uint64((c + 1) << 40)
        signed, filled = _mixed(sums ^ _mixed(tag * _MIX)), counts > 0
        hashes.append(signed[filled] if filled.sum() > k else signed)
        needs.append(max(1, int(filled.sum()) - k))
    return hashes, needs


def _rows(batch: pa.RecordBatch, n: int, step: int = 1000) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for at in range(0, batch.num_rows, step):
        part = batch.slice(at, step)
        yield part, ngram_sets(part.column("_text").to_pylist(), n)


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _met_before(centres: pd.Series, centre: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs also meet in the group of a smaller centre."""
    earlier = [c[c < centre] for c in map(np.asarray, centres)]
    code, _ = pd.factorize(np.concatenate(earlier))
    held = np.zeros((len(earlier), code.max(initial=-1) + 1), np.float32)
    held[np.repeat(np.arange(len(earlier)), [len(c) for c in earlier]), code] = 1
    return held[left] @ held[right].T > 0


def _linked_blocks(percent: int):
    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates("node").reset_index(drop=True)
        left, right = (np.flatnonzero(pdf["block"] == b) for b in (pdf["i"].iloc[0], pdf["j"].iloc[0]))
        sets = [np.asarray(g).view(np.uint64) for g in pdf["grams"]]
        sizes = np.array([len(g) for g in sets])
        order, at, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        doc = np.repeat(np.arange(len(sets)), sizes)
        shared = np.flatnonzero(seen > 1)  # the others are in no overlap
        place = np.full(len(order), -1)
        place[shared] = np.arange(len(shared))
        at = place[at]
        doc, at = doc[at >= 0], at[at >= 0]
        by_place = np.argsort(at, kind="stable")
        doc, at = doc[by_place], at[by_place]
        overlap = np.zeros((len(left), len(right)), np.float64)
        for lo in range(0, len(shared), FRAGMENT):
            a, b = np.searchsorted(at, [lo, lo + FRAGMENT])
            held = np.zeros((len(sets), min(FRAGMENT, len(shared) - lo)), np.float32)
            held[doc[a:b], at[a:b] - lo] = 1
            overlap += held[left] @ held[right].T
        union = sizes[left][:, None] + sizes[right][None, :] - overlap
        linked = (100 * overlap >= percent * union) & (left[:, None] != right[None, :])
        counted = linked & ~_met_before(pdf["centres"], pdf["centre"].iloc[0], left, right)
        weight = pdf["copies"].to_numpy()
        links = np.zeros(len(sets), np.int64)
        links[left] += counted @ weight[right]
        if pdf["i"].iloc[0] != pdf["j"].iloc[0]:
            links[right] += counted.T @ weight[left]
        label = np.arange(len(sets))
        while True:  # the smallest position that each document reaches
            new = label.copy()
            new[left] = np.minimum(new[left], np.where(linked, new[right][None, :], len(sets)).min(1, initial=len(sets)))
            np.minimum.at(new, right, np.where(linked, new[left][:, None], len(sets)).min(0, initial=len(sets)))
            if (new == label).all():
                break
            label = new
        keep = (label != np.arange(len(sets))) | (links > 0)
        return pd.DataFrame({"a": pdf["node"][keep], "b": pdf["node"].to_numpy()[label][keep], "links": links[keep]})
    return compare


def jaccard_components(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of
    `percent` / 100 or more, and group linked documents.

    Returns one row per row of `docs`: the id, `text_hash` (xxhash64 of the text,
    which tells rows with a repeated id apart), `n_shingles` (set size),
    `n_links` (other rows linked to it, copies included) and `component_id`, the
    smallest id reachable by links, itself included, and `group`, a key of the
    linked rows that also exists where ids are missing. Texts that are null or have
    no words are linked with nothing and are their own component (`group` is null). Repeated rows
    are copies of each other. A null id is no candidate for the smallest id; a
    group without any id has a null `component_id`. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.xxhash64(text_col).alias("_hash"),
                       F.col(text_col).cast("binary").alias("_text"))

    def profile(batches):
        for batch in batches:
            for part, sets in _rows(batch, n):
                signed = [piece_signatures(s, percent) for s in sets]
                lists = np.cumsum([0, *(len(h) for h, _ in signed)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), part.column("_hash"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([set_id(s) for s in sets], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(lists), _longs([x for h, _ in signed for x in h])),
                     pa.array([c for _, c in signed], pa.list_(pa.int64()))],
                    ["_id", "_hash", "size", "node", "pieces", "needs"])

    profiled = saved(rows.mapInArrow(profile, "_id long, _hash long, size long, node long, "
                                     "pieces array<array<long>>, needs array<long>"),
                     "ngram-profiles")
    classes = saved(profiled.where("size > 0").groupBy("node").agg(
        F.min("_id").alias("first_id"), F.count("*").alias("copies"),
        F.min(F.struct("_id", "_hash")).alias("chosen")), "ngram-classes")
    total = profiled.count()
    hot = classes.where((F.col("copies") > 1) & (F.col("copies") * HOT_SHARE >= total)).select("node", "chosen")

    # at most HOT_SHARE sets can be held by so large a share of all rows
    signed = profiled.where("size > 0").join(F.broadcast(hot), "node", "left").where(
        F.col("chosen").isNull() | F.struct("_id", "_hash").eqNullSafe(F.col("chosen")))
    lists = signed.select("node", F.inline(F.arrays_zip("pieces", "needs"))).select(
        "node", "needs", F.size("pieces").alias("list"), F.explode("pieces").alias("piece"))
    holders = Window.partitionBy("piece")
    shared = saved(lists.withColumn("n", F.count("*").over(holders)).where("n > 1").drop("n"), "ngram-shared-pieces")
    # a set with fewer shared pieces than any partner would need has no partner
    able = shared.groupBy("node", "list", "needs").agg(F.count("*").alias("n")).where("n >= needs").select("node", "list")
    near = shared.join(able, ["node", "list"]).withColumn("centre", F.min("node").over(holders))
    near = saved(near.where("node <> centre").select("node", "centre").distinct(), "ngram-candidates")
    near = near.union(near.select(F.col("centre").alias("node"), "centre").distinct())
    sizes = near.groupBy("centre").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    # a set has no more centres than pieces
    groups = near.join(sizes, "centre").groupBy("node").agg(F.collect_list(F.struct("centre", "blocks")).alias("groups"))
    wanted = groups.join(classes, "node").select(
        "node", "groups", "copies", F.col("chosen._id").alias("_id"), F.col("chosen._hash").alias("_hash"))
    texts = rows.alias("r").join(wanted.alias("w"), F.col("r._id").eqNullSafe(F.col("w._id")) & (
        F.col("r._hash") == F.col("w._hash"))).select("node", "groups", "copies", "_text")

    def gather(batches):
        for batch in batches:
            for part, sets in _rows(batch, n):
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("node", "groups", "copies")), _longs(sets)],
                    ["node", "groups", "copies", "grams"])

    sets = texts.mapInArrow(gather, "node long, groups array<struct<centre:long,blocks:int>>, copies long, grams array<long>")
    pairs = sets.select("node", "copies", "grams", F.col("groups.centre").alias("centres"), F.inline("groups")).withColumn(
        "block", F.pmod(F.hash("node"), F.col("blocks")))
    pairs = pairs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "centre", "centres", "block", "copies", "grams", F.least("block", "other").alias("i"),
        F.greatest("block", "other").alias("j"))
    links = saved(pairs.groupBy("centre", "i", "j").applyInPandas(
        _linked_blocks(percent), "a long, b long, links long"), "ngram-links")

    groups = components(links.select("a", "b"), "ngram-components")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labelled = classes.join(groups, "node", "left").join(counts, "node", "left").select(
        "node", "first_id", "copies", F.coalesce("component", "node").alias("component"),
        F.coalesce("links", F.lit(0)).alias("links"))
    lowest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = labelled.join(lowest, "component").select(
        "node", "component_id", F.col("component").alias("group"), (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return profiled.join(labelled, "node", "left").select(
        F.col("_id").alias(id_col), F.col("_hash").alias("text_hash"), F.col("size").alias("n_shingles"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("_id")).alias("component_id"), "group")


def one_per_group(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without near duplicates: of each group of linked rows the one with
    the smallest id stays (rows without an id come last). Of repeated rows one
    stays; texts without words are all kept but for repeated rows."""
    key = F.xxhash64(F.col(id_col).cast("long"), F.xxhash64(text_col))
    found = jaccard_components(docs, n, percent, id_col, text_col)
    found = found.select("group", F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("_id"), "text_hash")
    kept = found.where("group is not null").groupBy("group").agg(F.min(F.struct("missing", "_id", "text_hash")).alias("k"))
    kept = kept.select("k._id", "k.text_hash").union(found.where("group is null").select("_id", "text_hash"))
    kept = kept.select(F.xxhash64("_id", "text_hash").alias("_key"))
    return docs.withColumn("_key", key).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)
