"""Warehouse facts as analytical inputs.

Loads append, so a natural key can hold many rows. `current_facts` keeps the
latest one per key with a `max_by` aggregate: Spark combines map-side before
the shuffle, so a key that was reloaded thousands of times (one area can hold
a large share of the rows) still sends one row per input partition, never a
whole group to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NATURAL_KEYS = {
    "unemployment": ("country_code", "year", "month", "age_group"),
    "employment": ("country_code", "industry_id", "year"),
    "wage": ("country_code", "industry_id", "year"),
}

MEASURES = {
    "unemployment": ("unemployment_rate",),
    "employment": ("employment_count", "employment_pct"),
    "wage": ("wage_local", "wage_local_currency", "wage_annual_usd_ppp"),
}


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per `keys`: the row with the greatest `order` tuple.

    Null keys group together (they compare equal). `columns` defaults to every
    non-key column. Implemented as `max_by(struct(columns), struct(order))`,
    a partially aggregated hash aggregate.
    """
    keys = list(keys)
    cols = [c for c in (columns or df.columns) if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("_latest")).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in cols])


def current_facts(facts: DataFrame, kind: str) -> DataFrame:
    """Each natural key once: latest `loaded_at` wins, ties go to the greatest id."""
    return latest_by_key(facts, NATURAL_KEYS[kind], ("loaded_at", "id"))


def with_country(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Inner join to the area dimension, adding `country_name`; orphan areas drop.

    `countries` grows with the data, so the join strategy is left to Spark: it
    broadcasts when the measured size is under the broadcast threshold and
    falls back to a sort-merge join beyond it.
    """
    dim = countries.select("country_code", "country_name")
    return facts.join(dim, "country_code", "inner")


def with_industry(facts: DataFrame, industries: DataFrame) -> DataFrame:
    """Inner join to the industry dimension, adding `industry` (its common name).

    The industry dimension is a small fixed crosswalk (one row per industry),
    so it is broadcast.
    """
    dim = industries.select("industry_id", F.col("common_name").alias("industry"))
    return facts.join(F.broadcast(dim), "industry_id", "inner")


def star(facts: DataFrame, kind: str, countries: DataFrame, industries: DataFrame | None = None,
         measures: Sequence[str] | None = None) -> DataFrame:
    """Current facts of one kind joined to their dimensions.

    With `measures`, only the natural key, those measures and the load order
    go through the deduplication, so the scan reads no other column (the
    picked struct otherwise keeps every column alive).
    """
    if measures is not None:
        facts = facts.select(*NATURAL_KEYS[kind], *measures, "loaded_at", "id")
    out = with_country(current_facts(facts, kind), countries)
    if industries is not None and kind in ("employment", "wage"):
        out = with_industry(out, industries)
    return out


def annual_rates(unemployment: DataFrame) -> DataFrame:
    """Annual all-ages rates: null month (annual average) and age group 'total'."""
    return unemployment.where(F.col("month").isNull() & (F.col("age_group") == F.lit("total")))


def annual_rate_star(tables, start: int | None = None, end: int | None = None) -> DataFrame:
    """Current annual all-ages unemployment per area and year, with names.

    Year bounds are applied before the deduplication so they reach the scan.
    """
    facts = tables.unemployment_facts
    facts = annual_rates(facts)
    if start is not None:
        facts = facts.where(F.col("year") >= start)
    if end is not None:
        facts = facts.where(F.col("year") <= end)
    return star(facts, "unemployment", tables.countries, measures=["unemployment_rate"])


def industry_star(tables, kind: str, industry: str | None = None, measures: Sequence[str] | None = None) -> DataFrame:
    """Current employment or wage facts with area and industry names.

    With `industry`, only that industry's facts are kept; the filter is
    rewritten into an `industry_id IN (...)` predicate over the small
    dimension so it prunes before the deduplication shuffle.
    """
    facts = tables.get(f"{kind}_facts")
    industries = tables.industries
    if industry is not None:
        industries = industries.where(F.col("common_name") == F.lit(industry))
        facts = facts.join(F.broadcast(industries.select("industry_id")), "industry_id", "left_semi")
    return star(facts, kind, tables.countries, industries, measures)
