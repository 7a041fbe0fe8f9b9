"""Sharding by balanced label propagation.

Documents are linked through what they share: a whole text, or a sentence or line.
Equal texts form one node. Over a few rounds every node asks for the shard that
most of its neighbours are in, and moves there if the shard has room. The final
cut lays the documents out in shard order, linked ones side by side, and divides
that order into shards of equal row counts. At most one group of equal texts lies
across each cut. These few groups are then placed again, each whole where a shard has
room or single documents to give away.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved, uniform
from strata.operators.ordering import global_row_number


def shared_pieces(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`node` (a distinct text) and `hub` (a sentence or line that another text has too)."""
    lines = docs.select(F.xxhash64(text_col).alias("node"), F.explode(F.split(text_col, r"[\n.!?]")).alias("line"))
    lines = lines.select("node", F.trim("line").alias("line")).where("line != ''").select("node", F.xxhash64("line").alias("hub")).distinct()
    common = lines.groupBy("hub").agg(F.count("*").alias("n")).where("n > 1").select("hub")
    return lines.join(common, "hub")


def propagate(nodes: DataFrame, links: DataFrame, shards: int, rounds: int = 3) -> DataFrame:
    """`nodes` (`node`, `weight`) with a `label`, the preferred shard.

    A hub passes on only the shard that holds most of its weight, so a round
    handles each link once, however many neighbours a hub has. Moves into a
    shard are admitted up to its quota of the total weight.
    """
    labels = nodes.withColumn("label", F.pmod("node", F.lit(shards)).cast("int"))
    for turn in range(rounds):
        held = links.join(labels, "node").groupBy("hub", "label").agg(F.sum("weight").alias("w"))
        leading = held.groupBy("hub").agg(F.max_by("label", F.struct("w", "label")).alias("wanted"))
        votes = links.join(leading, "hub").groupBy("node", "wanted").agg(F.count("*").alias("votes"))
        wishes = votes.groupBy("node").agg(F.max_by("wanted", F.struct("votes", "wanted")).alias("wanted"))
        asked = labels.join(wishes, "node", "left").withColumn("moves", F.coalesce(F.col("wanted") != F.col("label"), F.lit(False)))
        stay = asked.groupBy("label").agg(
            F.sum(F.when(~F.col("moves"), F.col("weight")).otherwise(0)).alias("stay"))
        come = asked.where("moves").groupBy(F.col("wanted").alias("label")).agg(F.sum("weight").alias("come"))
        quota = nodes.agg((F.sum("weight") / shards).alias("q")).first()["q"] or 0
        room = stay.join(come, "label", "full").select(
            F.col("label").alias("wanted"), ((quota - F.coalesce("stay", F.lit(0))) / F.col("come")).alias("room"))
        # one row per shard
        placed = asked.join(F.broadcast(room), "wanted", "left")
        admitted = F.col("moves") & (uniform(F.col("node"), seed=turn) < F.col("room"))
        labels = saved(placed.select("node", "weight", F.when(admitted, F.col("wanted")).otherwise(
            F.col("label")).alias("label")), "shard-labels")
    return labels


def rehouse(cut: dict[int, dict[int, int]], singles: dict[int, int], shards: int) -> tuple[dict[int, int], Counter, Counter]:
    """New places for the groups that lie across cuts. `cut` has each group's rows by shard,
    and `singles` the number of single documents of each shard.

    Returns the shard of every group that fits one whole, how many single documents each
    shard gives away for that, and the places left for these and for the other groups.
    """
    room, given, homes = Counter(), Counter(), {}
    for parts in cut.values():
        room.update(parts)
    for group, parts in sorted(cut.items(), key=lambda item: (-sum(item[1].values()), item[0])):
        size = sum(parts.values())
        lacking = {s: max(0, size - room[s]) for s in range(shards)}
        fitting = [s for s in lacking if lacking[s] <= singles.get(s, 0) - given[s]]
        if fitting:
            home = homes[group] = min(fitting, key=lambda s: (lacking[s], -parts.get(s, 0), s))
            given[home] += lacking[home]
            room[home] += lacking[home] - size
    return homes, given, room


def keep_groups_whole(placed: DataFrame, shards: int, total: int) -> DataFrame:
    """`placed` (`node`, `weight`, `shard`, `slot` and others) with groups of equal texts
    moved off the cuts. Rows only swap places, so that shards keep their sizes."""
    last = F.lit(total).cast("long") * (F.col("shard") + 1) + shards - 1
    edges = placed.where((F.col("weight") > 1) & (F.col("weight") <= total // shards)).where(
        (F.col("slot") == 0) | (F.col("_rn") == F.floor(last / shards)))
    # at most two rows per shard, as are all that follow here
    across = [r["node"] for r in edges.groupBy("node").agg(F.count_distinct("shard").alias("n")).where("n > 1").collect()]
    if not across:
        return placed
    moving = F.col("node").isin(across)
    cut: dict[int, dict[int, int]] = {}
    for r in placed.where(moving).groupBy("node", "shard").count().collect():
        cut.setdefault(r["node"], {})[r["shard"]] = r["count"]
    singles = {r["shard"]: r["count"] for r in placed.where("weight = 1").groupBy("shard").count().collect()}
    homes, given, room = rehouse(cut, singles, shards)

    spark = placed.sparkSession
    loose = placed.where(moving & ~F.col("node").isin([*homes]))
    if any(given.values()):
        before, rows = 0, []
        for s in sorted(s for s in singles if given[s]):
            rows.append((s, before, given[s]))
            before += singles[s]
        givers = spark.createDataFrame(rows, "shard int, _before long, _given long")
        numbered = global_row_number(placed.where("weight = 1").join(F.broadcast(givers), "shard"), ["shard", "slot"], "_n")
        loose = loose.unionByName(numbered.where(F.col("_n") - F.col("_before") <= F.col("_given")).select(placed.columns))
    ends = [sum(room[i] for i in range(s + 1)) for s in range(shards)]
    to = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < F.col("_n")))
    moved = global_row_number(loose, ["node", "slot"], "_n").withColumn("_to", to).drop("_n")
    if homes:
        new = spark.createDataFrame([*homes.items()], "node long, _to int")
        moved = moved.unionByName(placed.join(F.broadcast(new), "node"))
    # rows in the order of their new shards take the places that all of them leave, in order
    moved = saved(global_row_number(moved, ["_to", "node"], "_n"), "shard-moves")
    places = global_row_number(moved.select("shard", "slot"), ["shard", "slot"], "_n")
    moved = moved.drop("shard", "slot").join(places, "_n").select(placed.columns)
    return placed.join(moved.select("_rn"), "_rn", "left_anti").unionByName(moved)


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A shard for every row of `docs`; row counts differ by at most one.

    Returns the id, `size` (UTF-8 bytes of the text plus 1), `text_crc32`,
    `shard` (0 to `shards` - 1) and `slot`, the row's place in its shard, without
    gaps. Null texts count as empty. Repeated rows each get a slot of their own;
    null ids are kept. Other columns are ignored.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = saved(docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("node")), "shard-rows")
    nodes = saved(rows.groupBy("node").agg(F.count("*").alias("weight")), "shard-nodes")
    links = saved(shared_pieces(docs.select(text.alias(text_col)), text_col), "shard-links")
    labels = propagate(nodes, links, shards)
    hubs = links.groupBy("node").agg(F.min("hub").alias("hub"))
    placed = rows.join(labels.join(hubs, "node", "left"), "node")
    ordered = global_row_number(placed, ["label", "hub", "node", id_col], "_rn")
    total = max(1, rows.count())
    ordered = ordered.withColumn("shard", F.expr(f"cast((_rn - 1) * {shards} div {total} as int)"))
    ordered = ordered.withColumn("slot", F.expr(f"_rn - 1 - (shard * {total}L + {shards - 1}) div {shards}"))
    ordered = saved(ordered.select(id_col, "size", "text_crc32", "node", "weight", "shard", "slot", "_rn"), "shard-places")
    return keep_groups_whole(ordered, shards, total).select(id_col, "size", "text_crc32", "shard", "slot")
