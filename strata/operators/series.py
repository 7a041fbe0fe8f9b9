"""Per-series window operators over an annual panel.

A series is all rows of one entity ordered by period. Every window here is
partitioned by the entity, so rows of different entities never meet in one
task; after the natural-key deduplication a series holds one row per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numeric import pct_change, round_decimal


def series_window(entity: Sequence[str] | str = "country_code", period: str = "year"):
    entity = [entity] if isinstance(entity, str) else list(entity)
    return Window.partitionBy(*entity).orderBy(period)


def whole_series(entity: Sequence[str] | str = "country_code"):
    entity = [entity] if isinstance(entity, str) else list(entity)
    return Window.partitionBy(*entity)


def previous_value(value: str, entity="country_code", period: str = "year") -> Column:
    """The value of the series' previous row (the nearest earlier period present)."""
    return F.lag(F.col(value)).over(series_window(entity, period))


def first_value(value: str, entity="country_code", period: str = "year") -> Column:
    """The value in the series' first row, even when that value is null."""
    w = series_window(entity, period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.first(F.col(value), ignorenulls=False).over(w)


def filled_forward(value: str, entity="country_code", period: str = "year") -> Column:
    """The value, or the series' last earlier one that is not null."""
    w = series_window(entity, period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(F.col(value), ignorenulls=True).over(w)


def growth_pct(value: str, entity="country_code", period: str = "year", digits: int | None = 2) -> Column:
    """(v - prev) / prev * 100 against the previous row, rounded half up.

    Decimal inputs stay decimal, so the rounding is exact. Null when either
    side is null or the previous value is zero.
    """
    g = pct_change(F.col(value), previous_value(value, entity, period))
    return g if digits is None else round_decimal(g, digits)


def quantile_bucket(n: int, order: Sequence[str], entity="country_code") -> Column:
    """Split each series, ordered by `order`, into n consecutive buckets (NTILE)."""
    entity = [entity] if isinstance(entity, str) else list(entity)
    return F.ntile(n).over(Window.partitionBy(*entity).orderBy(*order))


def window_means(df: DataFrame, value: str, windows: dict[str, tuple[int, int]], entity="country_code",
                 period: str = "year", counts: bool = False, as_double: bool = True) -> DataFrame:
    """Mean of `value` per entity within each named inclusive period window.

    One grouped aggregation with conditional averages, side by side. A window
    with no non-null value gives null (and a count of 0).
    """
    entity = [entity] if isinstance(entity, str) else list(entity)
    # a decimal mean has four places more than its input
    v = F.col(value).cast("double" if as_double else "decimal(24,14)")
    aggs = []
    for name, (lo, hi) in windows.items():
        inside = F.col(period).between(lo, hi)
        aggs.append(F.avg(F.when(inside, v)).alias(f"{name}_avg"))
        if counts:
            aggs.append(F.count(F.when(inside, F.col(value))).alias(f"n_{name}"))
    return df.groupBy(*entity).agg(*aggs)
