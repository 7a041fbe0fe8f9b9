"""Display-text expressions: grouped fixed-point numbers with explicit signs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_number(value: Column, digits: int, signed: bool) -> Column:
    """Text of `value` with ',' thousands separators and `digits` decimals.

    `format_number` rounds the exact binary value, ties to even (the double
    nearest 2.675 lies just below it, so it gives '2.67'). A leading '+' is added
    for positive values when `signed`, '-' for negative ones, and a value
    whose text is all zeros carries no sign (never '-0').
    """
    magnitude = F.format_number(F.abs(value), digits)
    zero = magnitude.rlike(r"^[0.,]+$")
    sign = (
        F.when(zero, F.lit(""))
        .when(value < 0, F.lit("-"))
        .when((value > 0) & F.lit(signed), F.lit("+"))
        .otherwise(F.lit(""))
    )
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(F.concat(sign, magnitude))


def direction_label(value: Column) -> Column:
    """'higher' for a positive value, 'lower' for a negative one, 'equal' for zero."""
    return (
        F.when(value > 0, F.lit("higher"))
        .when(value < 0, F.lit("lower"))
        .when(value == 0, F.lit("equal"))
    )
