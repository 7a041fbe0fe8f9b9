"""Annual panels built from the landing zone.

Cube areas publish annual cubes: their current cells give rates, wage bills,
employed persons and published totals. Series areas publish monthly series:
catalogued monthly values are averaged to years and related to external
totals. The three panels (unemployment, wage, employment) stack both kinds of
area, one row per area, industry and year.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import round_half_even
from strata.operators import harmonise as H
from strata.operators.facts import current_facts
from strata.plans.landing import (
    catalogued_months,
    cube_cells,
    current_months,
    current_of,
    dimensions_of,
    unusable,
)
from strata.session import in_parallel, run_dir
from strata.sources.csv import read_csv, write_csv
from strata.sources.versions import new_version, publish, publish_many
from strata.sources.jsonstat import cell_name, codes_map, decode_cells, dimension_categories, parse_cubes
from strata.sources.tables import LANDING_SCHEMAS, Tables

log = logging.getLogger(__name__)

YEARS = (2010, 2024)
FOCAL = "Technology"
D = "double"

PANEL_SCHEMAS = {
    "unemployment": "country_code STRING, year INT, unemployment_rate DOUBLE, source STRING",
    "wage": ("country_code STRING, year INT, industry_code STRING, industry STRING, wage_local DOUBLE, "
             "wage_local_currency STRING, wage_annual_usd_ppp DOUBLE"),
    "employment": ("country_code STRING, year INT, industry_code STRING, industry STRING, "
                   "employment_count DOUBLE, employment_pct DOUBLE"),
}


class Landing:
    """Decoded views of one data set's landing zone for one job.

    Used lazily, every panel decodes what it needs. A job that builds several
    panels first calls `stage(folder)`: the cube documents are parsed once
    (kept for the step) into current cells and cube dimensions, the bundles
    into current monthly values, all written as tables under `folder`; the
    panels then read those tables, and the lineage of the landing decode is
    cut there.
    """

    def __init__(self, spark: SparkSession, data_dir: str, cube_docs: DataFrame | None = None,
                 series_docs: DataFrame | None = None, staged: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.data_dir = data_dir
        self.cube_docs = cube_docs if cube_docs is not None else self.t.cube_docs
        self.series_docs = series_docs if series_docs is not None else self.t.series_docs
        self.staged = staged or {}

    def stage(self, base: str) -> "Landing":
        folder = new_version(base, "_staged")
        parsed = parse_cubes(self.cube_docs).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            in_parallel({
                "cells": lambda: current_of(decode_cells(parsed, labels=False)).write.parquet(f"{folder}/cells"),
                "dims": lambda: dimensions_of(dimension_categories(parsed), counts=False).write.parquet(f"{folder}/dims"),
                "months": lambda: current_months(self.series_docs).write.parquet(f"{folder}/months"),
            })
        finally:
            parsed.unpersist()
        read = self.spark.read.parquet
        return Landing(self.spark, self.data_dir, self.cube_docs, self.series_docs,
                       {"cells": read(f"{folder}/cells"), "dims": read(f"{folder}/dims"),
                        "months": read(f"{folder}/months")})

    def cells(self, table_code: str, codes: dict[str, str] | None = None) -> DataFrame:
        """Current cells of one table, with their year. With `codes` by dimension,
        cells whose names lack them are left out before the latest fetch is sought."""
        if "cells" in self.staged:
            c = self.staged["cells"].where(F.col("table_code") == table_code)
        else:
            docs = self.cube_docs.where(F.col("table_code") == table_code)
            c = decode_cells(parse_cubes(docs), labels=False)
            for dimension, code in (codes or {}).items():
                c = c.where(cell_name(F.col("coords")).contains(f"{dimension}={code}"))
            c = current_of(c)
        return c.withColumn("year", H.year_of(F.col("codes")))

    def dims(self, table_code: str) -> DataFrame:
        if "dims" in self.staged:
            return self.staged["dims"].where(F.col("table_code") == table_code)
        docs = self.cube_docs.where(F.col("table_code") == table_code)
        return dimensions_of(dimension_categories(parse_cubes(docs)), counts=False)

    def months(self, measure: str) -> DataFrame:
        return catalogued_months(self.series_docs, self.t.series_catalog, measure,
                                 self.staged.get("months")).where(F.col("year").between(*YEARS))


# ---------------------------------------------------------------- unemployment

def annual_rate_rows(land: Landing, years=YEARS) -> DataFrame:
    chosen = {"Kjonn": "0", "Alder": "15-74", "ContentsCode": "Prosent"}
    cells = land.cells("UNEMP", chosen).where(F.col("year").between(*years))
    for dimension, code in chosen.items():  # a name may hold a code's text elsewhere
        cells = cells.where(H.code_of(F.col("codes"), dimension) == code)
    return cells.select("country_code", "year", F.col("value").alias("unemployment_rate"))


def clean_annual_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual all-sexes, ages 15-74 unemployment rate per area from current
    cube cells, 2010-2024, as published (no averaging; null rates kept)."""
    return annual_rate_rows(Landing(spark, data_dir))


def monthly_rate_rows(land: Landing) -> DataFrame:
    return H.annual_mean(land.months("unemployment_rate"), out="unemployment_rate")


def clean_monthly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual unemployment per area as the plain mean of the monthly rates
    present in catalogued monthly series, 2010-2024, unrounded."""
    return monthly_rate_rows(Landing(spark, data_dir))


def unemployment_rows(land: Landing) -> DataFrame:
    cube = annual_rate_rows(land).withColumn("source", F.lit("cube"))
    series = monthly_rate_rows(land).withColumn("source", F.lit("series"))
    both = cube.exists() & series.exists()
    return cube.unionByName(series).where(both)


def unemployment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube rates and averaged monthly rates stacked, repeated keys kept; empty
    unless both sources give rows (checked with two EXISTS subqueries)."""
    return unemployment_rows(Landing(spark, data_dir))


# ---------------------------------------------------------------- wages

def per_capita_rows(land: Landing) -> DataFrame:
    meta = H.industries_with_measures(land.dims("WAGE"), {"_bill": ("wages", "lonn"), "_persons": ("employed", "syssels")})
    cells = land.cells("WAGE").where(F.col("year").isNotNull()).select(
        "country_code", "year", "value",
        H.code_of(F.col("codes"), "NACE").alias("industry_code"),
        H.code_of(F.col("codes"), "ContentsCode").alias("_contents"))
    j = cells.join(meta, ["country_code", "industry_code"], "inner")
    g = j.groupBy("country_code", "industry_code", "industry_label", "year").agg(
        F.max(F.when(F.col("_contents") == F.col("_bill"), F.col("value"))).alias("wage_bill"),
        F.max(F.when(F.col("_contents") == F.col("_persons"), F.col("value"))).alias("persons"))
    g = g.where(F.col("wage_bill").isNotNull() | F.col("persons").isNotNull())
    per_person = F.try_divide(F.col("wage_bill"), F.col("persons")) * F.lit(1000000.0) / F.lit(1000.0)
    return g.select("country_code", "industry_code", "industry_label", "year", "wage_bill", "persons",
                    per_person.alias("wage_annual_local"))


def per_capita_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual local wage per person per area, industry code and year from the
    current wage cubes: bill (millions) / persons (thousands) x 1e6 / 1e3."""
    return per_capita_rows(Landing(spark, data_dir))


def ppp_rows(land: Landing) -> DataFrame:
    pc = per_capita_rows(land)
    j = H.ppp_factor(pc, land.t.ppp_factors, land.t.countries)
    return j.select(
        "country_code", "industry_code", "industry_label", "year",
        round_half_even(F.col("wage_annual_local"), 0).alias("wage_local"), "factor",
        round_half_even(F.try_divide(F.col("wage_annual_local"), F.col("factor")), 0).alias("wage_annual_usd_ppp"))


def ppp_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-person local wages converted with each area's own PPP factor of the
    year (1 for international-unit areas, 10.5 when unknown), 0 dp half to even."""
    return ppp_rows(Landing(spark, data_dir)).drop("industry_label")


def annualise_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored wage as an annual amount by its unit tag."""
    w = Tables(spark, data_dir).wage_facts
    local = F.col("wage_local").cast(D)
    return w.select("id", "country_code", "year", "wage_local_currency", local.alias("wage_local"),
                    H.annualise(local, F.col("wage_local_currency")).alias("annual_local"))


def wage_rows(land: Landing) -> DataFrame:
    t = land.t
    cube = H.map_labels(ppp_rows(land), "industry_label", t.industry_labels)
    cur = t.countries.select("country_code", F.concat(F.col("currency"), F.lit("_annual")).alias("wage_local_currency"))
    cube = cube.join(cur, "country_code", "left").select(
        "country_code", "year", "industry_code", "industry", "wage_local", "wage_local_currency",
        "wage_annual_usd_ppp")
    focal_code = t.industries.where(F.col("common_name") == FOCAL).select(F.max("code_b")).scalar()
    hourly = H.annual_mean(land.months("tech_hourly_wage"), out="wage_local")
    series = hourly.select(
        "country_code", "year", focal_code.alias("industry_code"), F.lit(FOCAL).alias("industry"),
        "wage_local", F.lit("IUD_hourly").alias("wage_local_currency"),
        round_half_even(F.col("wage_local") * F.lit(H.HOURS_PER_YEAR), 0).alias("wage_annual_usd_ppp"))
    return cube.unionByName(series).where(F.col("year").between(*YEARS))


def wage_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual wage panel: cube areas through per-person wage and PPP, series
    areas through annualised hourly wages, 2010-2024."""
    return wage_rows(Landing(spark, data_dir))


# ---------------------------------------------------------------- employment

def share_total_rows(land: Landing) -> DataFrame:
    meta = H.industries_with_measures(land.dims("EMPL"), {"_persons": ("employed", "syssels")})
    cells = land.cells("EMPL").where(F.col("year").isNotNull()).select(
        "country_code", "year", F.col("value").alias("employment_thousands"),
        H.code_of(F.col("codes"), "NACE").alias("industry_code"),
        H.code_of(F.col("codes"), "ContentsCode").alias("_contents"))
    rows = cells.join(meta, ["country_code", "industry_code"], "inner").where(F.col("_contents") == F.col("_persons"))
    totals_lbl = H.total_labels(land.t.industry_labels)
    rows = rows.join(F.broadcast(totals_lbl), F.col("industry_label") == F.col("_total_label"), "left")
    is_total = F.col("_total_label").isNotNull()
    totals = rows.where(is_total).groupBy("country_code", "year").agg(
        F.max("employment_thousands").alias("total_thousands"))
    out = rows.join(totals, ["country_code", "year"], "left")
    return out.select("country_code", "industry_code", "industry_label", "year", "employment_thousands",
                      "total_thousands", H.share_pct(F.col("employment_thousands"), F.col("total_thousands")).alias("employment_pct"))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each industry's employed persons as a percentage of the same area and
    year's published total row (not of the sum of rows), 2 dp half to even."""
    return share_total_rows(Landing(spark, data_dir)).drop("industry_label")


def share_external_rows(land: Landing) -> DataFrame:
    emp = H.annual_mean(land.months("tech_employment"), out="employment_thousands")
    j = H.workforce_total(emp, land.t.workforce)
    return j.select("country_code", "year", "employment_thousands", "total_thousands",
                    H.share_pct(F.col("employment_thousands"), F.col("total_thousands")).alias("employment_pct"))


def share_of_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual mean focal-industry employment of series areas as a percentage
    of an external workforce total (150000 thousand when unknown)."""
    return share_external_rows(Landing(spark, data_dir))


def employment_rows(land: Landing) -> DataFrame:
    t = land.t
    cube = H.map_labels(share_total_rows(land), "industry_label", t.industry_labels)
    cube = cube.select(
        "country_code", "year", "industry_code", "industry",
        (F.col("employment_thousands") * F.lit(1000.0)).try_cast("long").cast(D).alias("employment_count"),
        "employment_pct")
    focal_code = t.industries.where(F.col("common_name") == FOCAL).select(F.max("code_b")).scalar()
    series = share_external_rows(land).select(
        "country_code", "year", focal_code.alias("industry_code"), F.lit(FOCAL).alias("industry"),
        (F.col("employment_thousands") * F.lit(1000.0)).alias("employment_count"), "employment_pct")
    return cube.unionByName(series).where(F.col("year").between(*YEARS))


def employment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual employment panel: cube areas with headcount from the total-row
    share, series areas from monthly series and external totals, 2010-2024."""
    return employment_rows(Landing(spark, data_dir))


def count_from_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount estimated from a stored share and the area's workforce total
    (150000 thousand when unknown), truncated to whole persons."""
    t = Tables(spark, data_dir)
    f = current_facts(t.employment_facts, "employment").where(F.col("employment_pct").isNotNull())
    f = f.select("country_code", "industry_id", "year", F.col("employment_pct").cast(D).alias("employment_pct"))
    j = H.workforce_total(f, t.workforce)
    est = (F.col("total_thousands") * F.col("employment_pct") / F.lit(100.0) * F.lit(1000.0)).try_cast("long")
    return j.select("country_code", "industry_id", "year", "employment_pct", "total_thousands",
                    est.alias("employment_count_est"))


# ---------------------------------------------------------------- labels

def harmonise_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every industry label found in usable landed cubes with its common name;
    unknown labels pass through unchanged and are flagged unmapped."""
    t = Tables(spark, data_dir)
    cats = dimension_categories(parse_cubes(t.cube_docs)).where(F.col("dimension") == "NACE")
    g = cats.groupBy("label").agg(F.count_distinct("country_code").alias("n_areas"))
    lk = t.industry_labels.select(F.col("label").alias("_lbl"), F.col("common_name").alias("_common"))
    j = g.join(F.broadcast(lk), F.col("label") == F.col("_lbl"), "left")
    return j.select("label", F.coalesce(F.col("_common"), F.col("label")).alias("common_name"),
                    F.col("_common").isNotNull().alias("mapped"), "n_areas")


def pivot_measures(spark: SparkSession, data_dir: str, measures=("Lonn", "Sysselsatte")) -> DataFrame:
    """Long wage-cube measures widened to one row per area, industry code and
    year over every fetch (each document once), repeated measures averaged.
    The pivot values are given, so no extra job is run to discover them."""
    docs = Tables(spark, data_dir).cube_docs.where(F.col("table_code") == "WAGE")
    cells = cube_cells(docs).withColumn("_codes", codes_map(F.col("coords")))
    cells = cells.select(
        "country_code", H.year_of(F.col("_codes")).alias("year"),
        H.code_of(F.col("_codes"), "NACE").alias("industry_code"),
        H.code_of(F.col("_codes"), "ContentsCode").alias("_contents"), "value")
    cells = cells.where(F.col("year").isNotNull() & F.col("_contents").isin(*measures))
    p = cells.groupBy("country_code", "industry_code", "year").pivot("_contents", list(measures)).agg(F.avg("value"))
    names = {m: m.lower() for m in measures}
    p = p.select("country_code", "industry_code", "year", *[F.col(m).alias(names[m]) for m in measures])
    cond = F.lit(False)
    for m in measures:
        cond = cond | F.col(names[m]).isNotNull()
    return p.where(cond)


# ---------------------------------------------------------------- export

def panel_export_csv(spark: SparkSession, data_dir: str, start_year: int = 2010, end_year: int = 2024,
                     out_dir: str | None = None) -> DataFrame:
    """Export the employment panel of a year range as headed CSV and return it
    as read back from the files under the panel's declared schema."""
    base = out_dir or run_dir(spark, "employment_csv")
    path = new_version(base, "employment_csv")
    rows = employment_rows(Landing(spark, data_dir)).where(F.col("year").between(start_year, end_year))
    write_csv(rows, path)
    publish(spark, base, "employment_csv", path)
    return read_csv(spark, path, PANEL_SCHEMAS["employment"])


# ---------------------------------------------------------------- refresh

def build_panels(land: Landing) -> dict[str, DataFrame]:
    return {"unemployment": unemployment_rows(land), "wage": wage_rows(land), "employment": employment_rows(land)}


def usable_landing(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[Landing, dict[str, Exception]]:
    """Quarantine unusable landed documents (written beside the panels) and
    return the landing view of the documents that passed. A landing table that
    cannot be read counts as empty there, and its error is returned."""
    t = Tables(spark, data_dir)
    q_path = new_version(out_dir, "quarantine")
    errors: dict[str, Exception] = {}

    def passed(name: str) -> DataFrame:
        try:
            docs, path = t.get(name), f"{q_path}/source_table={name}"
            unusable(name, docs).drop("source_table").write.parquet(path)
            return docs.join(spark.read.parquet(path).select("doc_id"), "doc_id", "left_anti")
        except Exception as error:
            log.exception("landing table %s cannot be read", name)
            errors[name] = error
            return spark.createDataFrame([], LANDING_SCHEMAS[name])

    docs = in_parallel({name: (lambda n=name: passed(n)) for name in LANDING_SCHEMAS})
    if len(errors) < len(docs):
        publish(spark, out_dir, "quarantine", q_path)
    return Landing(spark, data_dir, docs["cube_docs"], docs["series_docs"]), errors


def refresh_panels(spark: SparkSession, data_dir: str,
                   out_dir: str) -> tuple[list[tuple[str, bool, int]], dict[str, Exception]]:
    """Build and write the three panels as new published versions under
    `out_dir/<panel>/`, each replacing the previous one as current. A panel
    with no rows is not written; a failure in one landing table or panel does
    not stop the others. Returns (panel, written, n_rows) for each panel, and
    the errors by landing table or panel."""
    land, errors = usable_landing(spark, data_dir, out_dir)
    land = land.stage(out_dir)

    def write(name: str, df: DataFrame) -> tuple[str | None, int]:
        try:
            if df.isEmpty():
                return (None, 0)
            path = new_version(out_dir, name)
            df.write.parquet(path)
            return (path, spark.read.parquet(path).count())
        except Exception as error:
            log.exception("panel %s cannot be written", name)
            errors[name] = error
            return (None, 0)

    built = build_panels(land)
    done = in_parallel({name: (lambda n=name, d=df: write(n, d)) for name, df in built.items()})
    # One append publishes every written panel: appends to the log never run concurrently.
    written = [(name, path) for name, (path, _) in done.items() if path is not None]
    if written:
        publish_many(spark, out_dir, written)
    return [(name, done[name][0] is not None, done[name][1]) for name in built], errors


def panel_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The end-to-end batch job: landed cubes and bundles to the three written
    annual panels, reporting per panel whether it was written and its rows.
    Errors go to the log."""
    out_dir = out_dir or run_dir(spark, "panels")
    report, _ = refresh_panels(spark, data_dir, out_dir)
    return spark.createDataFrame(report, "panel STRING, written BOOLEAN, n_rows BIGINT")
