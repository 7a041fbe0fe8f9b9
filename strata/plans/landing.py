"""Jobs over the landing zone: decoding, current values, revisions, audits,
routing and quarantine of landed cubes and series bundles.

"Latest fetch wins" is always a `max_by` or `max` aggregate over (fetched_at, doc_id),
never a window: repeated fetches and exact copies of a document collapse
map-side, and arrival order (`landed_at`) plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import is_json_object
from strata.operators.ordering import previous_within
from strata.session import run_dir
from strata.sources.versions import new_version, publish
from strata.sources.bundles import SUCCEEDED, decimal_value, month_of, observations, parse_bundles
from strata.sources.jsonstat import (
    cell_name,
    codes_map,
    decode_cells,
    dimension_categories,
    parse_cubes,
    unique_docs,
)
from strata.sources.tables import Tables

YEARS = (2010, 2024)


# ---------------------------------------------------------------- cubes

def cube_cells(cube_docs: DataFrame, dedupe: bool = True) -> DataFrame:
    """Cells of every usable cube. With `dedupe`, each doc_id is decoded once."""
    docs = unique_docs(cube_docs) if dedupe else cube_docs
    return decode_cells(parse_cubes(docs))


def jsonstat_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed JSON-stat cube as one row per cell: document, position,
    (dimension, code, label) coordinates in id order, and the value."""
    return cube_cells(Tables(spark, data_dir).cube_docs)


def current_cells(cube_docs: DataFrame) -> DataFrame:
    """Current value of every cell per (area, table, cell): the latest usable
    fetch holding it (fetched_at, then doc_id) wins, even with a null value.

    Also carries `codes`, the cell's dimension -> code map, for selections.
    Copies of a document need no separate deduplication: they give equal
    candidates to the same `max_by`.
    """
    return current_of(decode_cells(parse_cubes(cube_docs)))


def current_of(cells: DataFrame) -> DataFrame:
    """Latest fetch per (area, table, cell) of decoded cells, with `codes`."""
    cells = cells.withColumn("cell", cell_name(F.col("coords")))
    picked = F.max_by(F.struct("value", "doc_id", "fetched_at", codes_map(F.col("coords")).alias("codes")),
                      F.struct("fetched_at", "doc_id"))
    g = cells.groupBy("country_code", "table_code", "cell").agg(picked.alias("_c"))
    return g.select("country_code", "table_code", "cell", "_c.value", "_c.doc_id", "_c.fetched_at", "_c.codes")


def latest_cube_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every cube cell per area and table."""
    cells = decode_cells(parse_cubes(Tables(spark, data_dir).cube_docs), labels=False)
    cells = cells.withColumn("cell", cell_name(F.col("coords")))
    picked = F.max_by(F.struct("value", "doc_id", "fetched_at"), F.struct("fetched_at", "doc_id"))
    g = cells.groupBy("country_code", "table_code", "cell").agg(picked.alias("_c"))
    return g.select("country_code", "table_code", "cell", "_c.value", "_c.doc_id", "_c.fetched_at")


def cube_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell value that changed from one fetch of the same area and table
    to the next (fetched_at, then doc_id order). Null against a number is a
    change; two nulls are equal; the first fetch of a cell gives no row.

    The previous fetch of each cell comes from a distributed global order,
    so a cell fetched very often is still split across tasks."""
    cells = decode_cells(parse_cubes(unique_docs(Tables(spark, data_dir).cube_docs)), labels=False)
    cells = cells.select("country_code", "table_code", cell_name(F.col("coords")).alias("cell"), "doc_id",
                         "fetched_at", "value")
    prev = previous_within(cells, ["country_code", "table_code", "cell"], ["fetched_at", "doc_id"],
                           {"doc_id": "prev_doc_id", "value": "prev_value"})
    changed = prev.where(F.col("prev_doc_id").isNotNull() & ~F.col("value").eqNullSafe(F.col("prev_value")))
    return changed.select("country_code", "table_code", "cell", "doc_id", "fetched_at", "prev_doc_id",
                          "prev_value", "value")


def cube_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimensions and category codes each area's cube tables carry. Place,
    position and label come from the latest usable document holding the code;
    n_docs counts the distinct usable documents holding it."""
    cats = dimension_categories(parse_cubes(Tables(spark, data_dir).cube_docs))
    return dimensions_of(cats)


def dimensions_of(cats: DataFrame, counts: bool = True) -> DataFrame:
    """Per (area, table, dimension, code): place, position and label from the
    latest document holding the code, and with `counts` the number of
    distinct documents holding it."""
    picked = F.max_by(F.struct("dimension_position", "position", "label"), F.struct("fetched_at", "doc_id"))
    aggs = [picked.alias("_l")] + ([F.count_distinct("doc_id").alias("n_docs")] if counts else [])
    g = cats.groupBy("country_code", "table_code", "dimension", "code").agg(*aggs)
    return g.select("country_code", "table_code", "dimension", "code", "_l.dimension_position", "_l.position",
                    "_l.label", *(["n_docs"] if counts else []))


def cube_slice(spark: SparkSession, data_dir: str, table_code: str = "UNEMP",
               selection: dict[str, str] | None = None, first_year: int = 2010) -> DataFrame:
    """The selected cells of every landed cube of one table, every fetch its
    own rows: by default the all-sexes, ages 15-74 rate, years from 2010.
    The table filter reaches the Parquet scan before any body is parsed."""
    selection = selection or {"Kjonn": "0", "Alder": "15-74", "ContentsCode": "Prosent"}
    docs = Tables(spark, data_dir).cube_docs.where(F.col("table_code") == table_code)
    cells = cube_cells(docs).withColumn("_codes", codes_map(F.col("coords")))
    cond = F.lit(True)
    for dim, code in selection.items():
        cond = cond & (F.try_element_at(F.col("_codes"), F.lit(dim)) == F.lit(code))
    year = F.try_element_at(F.col("_codes"), F.lit("Tid")).try_cast("int")
    out = cells.where(cond).select("doc_id", "country_code", "fetched_at", year.alias("year"), "value")
    return out.where(F.col("year") >= first_year)


# ---------------------------------------------------------------- bundles

def series_observations(series_docs: DataFrame, dedupe: bool = True, years=YEARS) -> DataFrame:
    docs = unique_docs(series_docs) if dedupe else series_docs
    return observations(parse_bundles(docs), *years)


def series_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bundles as one row per observation of 2010-2024, with typed year
    and value and the positions of series and observation."""
    o = series_observations(Tables(spark, data_dir).series_docs)
    return o.select("doc_id", "country_code", "fetched_at", "series_pos", "obs_pos", "series_id", "year",
                    "period", "period_name", "value")


def series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bundle's status, and per series the number of observations and of
    missing values; a bundle with no series gets one row with null counts."""
    p = parse_bundles(unique_docs(Tables(spark, data_dir).series_docs))
    msg = F.col("_bundle.message")
    s = p.select(
        "doc_id", "country_code", F.col("_bundle.status").alias("status"),
        F.when(F.size(msg) > 0, F.array_join(msg, " | ")).alias("message"),
        F.posexplode_outer("_bundle.Results.series").alias("series_pos", "_s"))
    data = F.coalesce(F.col("_s.data"), F.array())
    has = F.col("_s").isNotNull()
    return s.select(
        "doc_id", "country_code", "status",
        F.coalesce(F.col("status") == F.lit(SUCCEEDED), F.lit(False)).alias("succeeded"),
        "message",
        F.when(has, F.col("series_pos")).cast("int").alias("series_pos"),
        F.col("_s.seriesID").alias("series_id"),
        F.when(has, F.size(data)).cast("int").alias("n_obs"),
        F.when(has, F.size(F.filter(data, lambda o: decimal_value(o["value"]).isNull()))).cast("int").alias("n_missing"),
    )


def current_months(series_docs: DataFrame, series: DataFrame | None = None) -> DataFrame:
    """Current monthly value of every series, 2010-2024: the latest document
    (fetched_at, then doc_id) wins, its first occurrence if repeated; a null
    there wins too. With `series`, only those whose `series_id` it lists: the
    others are left out before the latest document is sought."""
    o = series_observations(series_docs, dedupe=False).withColumn("month", month_of(F.col("period")))
    o = o.where(F.col("month").isNotNull())
    if series is not None:
        o = o.join(series, "series_id", "left_semi")
    # copies of a document agree in what follows the order, so they need no deduplication
    latest = F.max(F.struct("fetched_at", "doc_id", (-F.col("series_pos")).alias("sp"), (-F.col("obs_pos")).alias("op"),
                            "country_code", "value"))
    g = o.groupBy("series_id", "year", "month").agg(latest.alias("_m"))
    return g.select("series_id", "year", "month", "_m.country_code", "_m.value", "_m.doc_id", "_m.fetched_at")


def monthly_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current monthly value of every landed series for 2010-2024."""
    return current_months(Tables(spark, data_dir).series_docs)


def catalogued_months(series_docs: DataFrame, catalog: DataFrame, measure: str | None = None,
                      months: DataFrame | None = None) -> DataFrame:
    """Current months of catalogued series, with the catalog's area, measure
    and unit. The catalog grows with the data; Spark picks the join strategy.
    `months` may supply already computed current months."""
    cat = catalog.select("series_id", F.col("country_code").alias("_cat_country"), "measure", "unit")
    if measure is not None:
        cat = cat.where(F.col("measure") == measure)
    if months is None:
        months = current_months(series_docs, cat.select("series_id"))
    m = months.join(cat, "series_id", "inner")
    return m.withColumn("country_code", F.col("_cat_country")).drop("_cat_country")


def series_route(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each catalogued series' monthly values into its measure's own
    folder (`measure=<m>`) of a new published version under `out_dir`, which
    replaces the previous run's folders as current, and return what was
    written as read back from the folders."""
    t = Tables(spark, data_dir)
    base = out_dir or run_dir(spark, "series_route")
    path = new_version(base, "series_route")
    rows = catalogued_months(t.series_docs, t.series_catalog).select(
        "measure", "series_id", "country_code", "year", "month", "value", "unit")
    rows.write.partitionBy("measure").parquet(path)
    publish(spark, base, "series_route", path)
    back = spark.read.parquet(path)
    return back.select("measure", "series_id", "country_code", "year", "month", "value", "unit")


# ---------------------------------------------------------------- quarantine

def cube_reasons(cube_docs: DataFrame) -> DataFrame:
    """Each cube document with the first reason it cannot be used (null if usable)."""
    p = parse_cubes(cube_docs.withColumn("_body", F.col("body")))
    # a usable cube is a JSON object, so only the others are read once more
    reason = (F.when(F.col("_body").isNull(), F.lit("null_body"))
              .when(F.col("reason").isNotNull() & ~is_json_object(F.col("_body")), F.lit("invalid_json"))
              .otherwise(F.col("reason")))
    return p.select(*[c for c in cube_docs.columns if c != "body"], reason.alias("reason"))


def bundle_reasons(series_docs: DataFrame) -> DataFrame:
    """Each series bundle with the first reason it cannot be used (null if usable)."""
    b = F.col("body")
    status = F.get_json_object(b, "$.status")
    reason = (F.when(b.isNull(), F.lit("null_body"))
              .when(~is_json_object(b), F.lit("invalid_json"))
              .when(status.isNull() | (status != F.lit(SUCCEEDED)), F.lit("failed_status")))
    return series_docs.select(*[c for c in series_docs.columns if c != "body"], reason.alias("reason"))


def unusable(source_table: str, docs: DataFrame) -> DataFrame:
    """Unusable documents of one landing table, each doc_id once, with reasons."""
    reasons = {"cube_docs": cube_reasons, "series_docs": bundle_reasons}[source_table]
    # exploded, since a filter on the reason itself would parse a body again for each of its conditions
    found = reasons(unique_docs(docs)).select(
        F.lit(source_table).alias("source_table"), "doc_id", "country_code", F.explode_outer(F.array("reason")).alias("reason"))
    return found.where(F.col("reason").isNotNull())


def quarantine(cube_docs: DataFrame, series_docs: DataFrame) -> DataFrame:
    """Unusable documents of both landing tables."""
    return unusable("cube_docs", cube_docs).unionByName(unusable("series_docs", series_docs))


def landing_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine unusable landed documents: write them, with the first failing
    reason, to a new published version of the quarantine table under
    `out_dir` and return its rows. Good documents stay as they are."""
    t = Tables(spark, data_dir)
    base = out_dir or run_dir(spark, "quarantine")
    path = new_version(base, "quarantine")
    quarantine(t.cube_docs, t.series_docs).write.parquet(path)
    publish(spark, base, "quarantine", path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- coverage

def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogued series, the span of its current monthly values and the
    months missing inside it ('YYYY-MM', ascending): a coverage check of the
    landing zone. A series' month list is bounded by its span of months."""
    t = Tables(spark, data_dir)
    m = catalogued_months(t.series_docs, t.series_catalog).withColumn(
        "_m", F.col("year") * 12 + F.col("month") - 1)
    g = m.groupBy("series_id", "country_code", "measure").agg(
        F.min("_m").alias("_first"), F.max("_m").alias("_last"), F.count(F.lit(1)).alias("n_months"),
        F.collect_set("_m").alias("_have"))
    missing = F.array_except(F.sequence(F.col("_first"), F.col("_last")), F.col("_have"))
    def as_text(c):
        return F.format_string("%04d-%02d", F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"))

    label = F.transform(F.array_sort(missing), as_text)
    return g.select("series_id", "country_code", "measure", as_text(F.col("_first")).alias("first_month"),
                    as_text(F.col("_last")).alias("last_month"), "n_months", label.alias("missing_months"))


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, table and fetch: how many cells it revised against the
    previous fetch holding them, how many of those changed between a value
    and null, and the mean absolute change of the numeric revisions."""
    r = cube_revisions(spark, data_dir)
    numeric = F.col("value").isNotNull() & F.col("prev_value").isNotNull()
    return r.groupBy("country_code", "table_code", "doc_id", "fetched_at").agg(
        F.count(F.lit(1)).alias("n_revised"),
        F.count_if(~numeric).alias("n_null_changes"),
        F.avg(F.when(numeric, F.abs(F.col("value") - F.col("prev_value")))).alias("mean_abs_change"))
