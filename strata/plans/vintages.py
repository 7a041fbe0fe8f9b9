"""Rates as they were known at earlier dates.

Landed documents revise each other. A value is current from the first date after its
fetch until a later fetch brings another. Of all fetches between two dates only the
last one counts, so each value keeps one row per date at most before the dates are
put in order, however often its area was fetched.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import harmonise as H
from strata.plans.landing import YEARS, series_observations
from strata.sources.bundles import month_of
from strata.sources.jsonstat import codes_map, decode_cells, parse_cubes
from strata.sources.tables import Tables

FIRST, LAST = date(2024, 4, 1), date(2027, 1, 1)


def as_known(rows: DataFrame, keys: Sequence[str], value: str, order: Column, first: date = FIRST, last: date = LAST) -> DataFrame:
    """`keys`, `vintage` and `value`: what was known of each key at the start of every
    quarter from `first` to `last`, that is in the rows with an earlier `fetched_at`.
    The row with the greatest `order`, which starts with `fetched_at`, is the current one."""
    fetched = F.to_date("fetched_at")
    since = F.greatest(F.add_months(F.trunc(fetched, "quarter"), 3), F.lit(first))
    held = rows.select(*keys, since.alias("since"), F.struct(value).alias("_v"), order.alias("_order")).where(F.col("since") <= F.lit(last))
    held = held.groupBy(*keys, "since").agg(F.max_by("_v", "_order").alias("_v"))
    later = F.lead("since").over(Window.partitionBy(*keys).orderBy("since"))
    until = F.coalesce(F.add_months(later, -3), F.lit(last))
    quarters = F.sequence("since", until, F.expr("interval 3 months"))
    return held.select(*keys, "_v", quarters.alias("_q")).select(*keys, F.explode("_q").alias("vintage"), F.col(f"_v.{value}").alias(value))


def unemployment_vintages(spark: SparkSession, data_dir: str, years=YEARS) -> DataFrame:
    """Annual unemployment rates by area and source as they were known at the start of
    each quarter, so that an analysis can be repeated on the data of its day.

    Every landed document is decoded once. `landed_at` plays no part."""
    t = Tables(spark, data_dir)
    cells = decode_cells(parse_cubes(t.cube_docs.where(F.col("table_code") == "UNEMP")), labels=False)
    cells = cells.withColumn("codes", codes_map(F.col("coords"))).withColumn("year", H.year_of(F.col("codes")))
    chosen = {"Kjonn": "0", "Alder": "15-74", "ContentsCode": "Prosent"}
    for dimension, code in chosen.items():
        cells = cells.where(H.code_of(F.col("codes"), dimension) == code)
    cube = as_known(cells.where(F.col("year").between(*years)), ["country_code", "year"], "value", F.struct("fetched_at", "doc_id"))

    catalog = t.series_catalog.where(F.col("measure") == "unemployment_rate").select("series_id", F.col("country_code").alias("_area"))
    months = series_observations(t.series_docs, dedupe=False, years=years).withColumn("month", month_of(F.col("period")))
    months = months.where(F.col("month").isNotNull()).join(catalog, "series_id").withColumn("country_code", F.col("_area"))
    # of a month that a document repeats, the first one counts
    order = F.struct("fetched_at", "doc_id", (-F.col("series_pos")).alias("series"), (-F.col("obs_pos")).alias("place"))
    months = as_known(months, ["country_code", "series_id", "year", "month"], "value", order)
    series = H.annual_mean(months, keys=("vintage", "country_code", "year"))

    both = cube.withColumn("source", F.lit("cube")).unionByName(series.withColumn("source", F.lit("series")))
    return both.select("vintage", "country_code", "year", "source", F.col("value").alias("unemployment_rate"))
