"""Landed JSON-stat 2.0 cubes as Spark rows.

A cube document holds `id` (dimension ids in order), `size` (categories per
dimension), `dimension` (per id: category `index` and `label`) and a flat
row-major `value` list. Decoding is a narrow, per-document transformation:
`from_json` with a declared schema, then pure column expressions, an `explode`
into blocks of cells and one into cells. Documents are never gathered on the driver.

The category `index` may be an object (code -> position), an array of codes,
or absent for a single category; `value` may be an array or an object keyed
by position. Both are captured as raw JSON text by the declared schema and
re-read in the form they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructField, StructType

from strata.functions.json import json_object

CATEGORY = StructType([
    StructField("index", StringType()),
    StructField("label", MapType(StringType(), StringType())),
])
DIMENSION = StructType([
    StructField("label", StringType()),
    StructField("category", CATEGORY),
])
CUBE_SCHEMA = StructType([
    StructField("version", StringType()),
    StructField("class", StringType()),
    StructField("id", ArrayType(StringType())),
    StructField("size", ArrayType(LongType())),
    StructField("dimension", MapType(StringType(), DIMENSION)),
    StructField("value", StringType()),
])

META = ["doc_id", "country_code", "table_code", "fetched_at"]

COORD = "struct<dimension:string,code:string,label:string>"
BLOCK = 4096  # cells that are expanded at a time


def _starts_with(c: Column, ch: str) -> Column:
    return F.ltrim(c).startswith(ch)


def _codes_in_order(dim: Column) -> Column:
    """A dimension's category codes ordered by position.

    Object index: entries sorted by their position. Array index: as given.
    No index: the single key of the label map.
    """
    raw = dim["category"]["index"]
    labels = dim["category"]["label"]
    as_map = F.from_json(raw, MapType(StringType(), LongType()))
    by_pos = F.transform(
        F.array_sort(F.transform(F.map_entries(as_map), lambda e: F.struct(e["value"].alias("p"), e["key"].alias("c")))),
        lambda e: e["c"])
    as_array = F.from_json(raw, ArrayType(StringType()))
    return (
        F.when(raw.isNull(), F.map_keys(labels))
        .when(_starts_with(raw, "["), as_array)
        .when(_starts_with(raw, "{"), by_pos)
    )


def parse_cubes(docs: DataFrame) -> DataFrame:
    """Parse each cube body once; add decoded parts and a `usable` flag.

    Adds `_dims` (array of dimension, codes and their labels by position,
    size, stride in id order), `_values` / `_value_map`, `_n_cells` and `reason` (null when the
    document is usable; else 'not_dataset' or 'size_mismatch'). Bodies that
    are null or not a JSON object parse to nulls and read as not a dataset.
    """
    cube = json_object(F.col("body"), CUBE_SCHEMA)
    df = docs.select(*[c for c in docs.columns if c != "body"], cube.alias("_cube"))
    ids, sizes, dims, raw_value = (F.col("_cube.id"), F.col("_cube.size"), F.col("_cube.dimension"),
                                   F.col("_cube.value"))
    values = F.when(_starts_with(raw_value, "["), F.from_json(raw_value, ArrayType(StringType())))
    value_map = F.when(_starts_with(raw_value, "{"), F.from_json(raw_value, MapType(StringType(), StringType())))
    # try_multiply: an overflowing size product marks the document unusable
    # instead of failing the job
    n_cells = F.aggregate(sizes, F.lit(1).cast("long"), lambda acc, x: F.try_multiply(acc, x))
    def describe(d, i):
        labels = F.try_element_at(dims, d)["category"]["label"]
        codes = _codes_in_order(F.try_element_at(dims, d))
        return F.struct(
            d.alias("dimension"),
            codes.alias("codes"),
            # labels aligned with codes (the code when unlabelled), so a cell's
            # label is an array index rather than a map search
            F.transform(codes, lambda c: F.coalesce(F.try_element_at(labels, c), c)).alias("labels"),
            F.try_element_at(sizes, i + 1).alias("size"),
            F.aggregate(F.slice(sizes, i + 2, F.size(sizes)), F.lit(1).cast("long"), lambda acc, x: acc * x).alias("stride"),
        )

    dim_info = F.transform(ids, describe)
    not_dataset = (
        ids.isNull() | sizes.isNull() | dims.isNull() | raw_value.isNull()
        | (values.isNull() & value_map.isNull())
        | (F.size(ids) != F.size(sizes))
        | F.exists(ids, lambda d: ~F.map_contains_key(dims, d))
        | F.exists(sizes, lambda s: s.isNull() | (s < 0))
        | n_cells.isNull()
    )
    reason = (
        F.when(not_dataset, F.lit("not_dataset"))
        .when(values.isNotNull() & (F.size(values) != n_cells), F.lit("size_mismatch"))
    )
    return df.select(
        *[c for c in df.columns if c != "_cube"],
        dim_info.alias("_dims"), values.alias("_values"), value_map.alias("_value_map"),
        n_cells.alias("_n_cells"), reason.alias("reason"),
    ).withColumn("usable", F.col("reason").isNull())


def _blocks(values: Column, value_map: Column, n_cells: Column) -> Column:
    """A cube's cells as blocks of up to `BLOCK` neighbours: `start`, `count`
    and the `values` of the first ones (the others have none).

    An array of values is cut into slices. An object's entries are sorted by
    position, and each one's block reaches to the next entry; an entry at -1
    stands before the first. Both take time in proportion to the values, and a
    long run without values costs one short block for each `BLOCK` cells.
    """
    def cut(first: Column, end: Column, held) -> Column:
        return F.transform(F.sequence(first, end - 1, F.lit(BLOCK).cast("long")), lambda at: F.struct(
            at.alias("start"), F.least(end - at, F.lit(BLOCK)).cast("int").alias("count"), held(at).alias("values")))

    zero = F.lit(0).cast("long")
    listed = F.transform(F.array(values), lambda v: cut(
        zero, n_cells, lambda at: F.slice(v, (at + 1).cast("int"), F.lit(BLOCK))))

    position = lambda e: e["key"].try_cast("long")
    known = F.filter(F.map_entries(value_map), lambda e: (position(e).cast("string") == e["key"]) & position(e).between(0, n_cells - 1))
    placed = F.array_sort(F.transform(known, lambda e: F.struct(position(e).alias("p"), e["value"].alias("v"))))
    before = F.array(F.struct(F.lit(-1).cast("long").alias("p"), F.lit(None).cast("string").alias("v")))

    def reach(entries: Column) -> Column:
        def block(e: Column, i: Column) -> Column:
            # a filter on codes may be evaluated before any other, so no block may hold a position below 0
            first, end = F.greatest(e["p"], zero), F.coalesce(F.get(entries, i + 1)["p"], n_cells)
            # of a repeated key, only the last entry has a block
            return F.when(end > first, cut(first, end, lambda at: F.when(at == e["p"], F.array(e["v"])))).otherwise(F.array())
        return F.flatten(F.transform(entries, block))

    keyed = F.transform(F.array(F.concat(before, placed)), reach)
    return F.when(values.isNotNull(), F.get(listed, F.lit(0))).otherwise(F.get(keyed, F.lit(0)))


def decode_cells(parsed: DataFrame, labels: bool = True) -> DataFrame:
    """One row per cell of each usable parsed cube.

    Cell `position` runs over 0..product(size)-1; on dimension i its category
    is the one at (position div stride_i) mod size_i, with stride_i the
    product of the later sizes. `coords` lists (dimension, code, label) in id
    order, the label falling back to the code; with `labels=False` labels are
    left null for jobs that select on codes only.
    """
    # The usability test sits inside the explode rather than in a filter, and
    # the explodes are the outer form followed by a null filter: a filter before
    # the explode (written, or inferred by Spark for a plain explode) would be
    # pushed below the parse and parse every body again.
    pos = F.col("position")
    blocks = F.when(F.col("usable") & (F.col("_n_cells") > 0), _blocks(F.col("_values"), F.col("_value_map"), F.col("_n_cells")))
    held = parsed.select(*META, "_dims", F.explode_outer(blocks).alias("_b")).where(F.col("_b").isNotNull())
    in_block = F.transform(F.sequence(F.lit(0), F.col("_b.count") - 1), lambda i: F.struct(
        (F.col("_b.start") + i).alias("position"), F.get(F.col("_b.values"), i).alias("value")))
    cells = held.select(*META, "_dims", F.explode_outer(in_block).alias("_c")).where(F.col("_c.position") >= 0)
    cells = cells.select(*META, "_dims", "_c.position", F.col("_c.value").alias("_value"))

    def coord(d):
        k = (F.floor(pos / d["stride"]) % d["size"] + 1).cast("int")
        label = F.try_element_at(d["labels"], k) if labels else F.lit(None).cast("string")
        return F.struct(d["dimension"].alias("dimension"), F.try_element_at(d["codes"], k).alias("code"),
                        label.alias("label"))

    return cells.select(
        *META, "position",
        F.transform(F.col("_dims"), coord).cast(f"array<{COORD}>").alias("coords"),
        F.col("_value").try_cast("double").alias("value"),
    )


def unique_docs(docs: DataFrame) -> DataFrame:
    """Each landed document once. Rows sharing a doc_id are exact copies, so
    any one will do; the aggregate combines copies map-side before the shuffle."""
    return docs.dropDuplicates(["doc_id"])


def cell_name(coords: Column) -> Column:
    """'dim=code;dim=code;...' in id order: the name of a cell within its table."""
    return F.array_join(F.transform(coords, lambda c: F.concat(c["dimension"], F.lit("="), c["code"])), ";")


def codes_map(coords: Column) -> Column:
    """Dimension id -> category code of a cell."""
    return F.map_from_entries(F.transform(coords, lambda c: F.struct(c["dimension"], c["code"])))


def dimension_categories(parsed: DataFrame) -> DataFrame:
    """One row per (usable document, dimension, category) with the dimension's
    place in `id`, the category's position and its label (or code)."""
    dims = parsed.select(*META, F.posexplode_outer(F.when(F.col("usable"), F.col("_dims"))).alias("dimension_position", "_d"))
    dims = dims.where(F.col("_d").isNotNull())
    pairs = F.arrays_zip(F.col("_d.codes").alias("code"), F.col("_d.labels").alias("label"))
    cats = dims.select(*META, F.col("_d.dimension").alias("dimension"), "dimension_position",
                       F.posexplode_outer(pairs).alias("position", "_c")).where(F.col("_c").isNotNull())
    return cats.select(*META, "dimension", F.col("dimension_position").cast("int").alias("dimension_position"),
                       F.col("_c.code").alias("code"), F.col("position").cast("int").alias("position"),
                       F.col("_c.label").alias("label"))
