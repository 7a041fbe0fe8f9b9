"""Column expressions for rounding, guarded arithmetic and test statistics.

Everything here builds JVM-side Spark expressions, so the callers stay inside
whole-stage code generation; nothing runs row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Wide decimal used when a double must be rounded "as an exact decimal".
EXACT = DecimalType(38, 12)


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero on the exact decimal value, returned as a double.

    Decimal inputs are rounded exactly; doubles are first read as a decimal
    (their shortest text form), which is what a warehouse rounding of a
    DECIMAL column does.
    """
    return F.round(c.try_cast(EXACT), digits).cast("double")


def round_decimal(c: Column, digits: int) -> Column:
    """Half-up rounding that keeps a decimal input decimal (no double detour)."""
    return F.round(c, digits)


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Round the binary double half to even at `digits` decimals.

    Scales, rounds with `rint` (ties to even) and unscales, so 2.675 at two
    decimals is 2.67: the same answer as NumPy's and pandas' `round`.
    """
    c = c.cast("double")
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, or null when either side is null or den is zero (never raises)."""
    return F.try_divide(num, den)


def pct_change(new: Column, old: Column) -> Column:
    """(new - old) / old * 100, null when old is null or zero."""
    return F.try_divide(new - old, old) * F.lit(100)


def student_t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t with `df` degrees of freedom.

    P(|T| > |t|) = I_x(df / 2, 1 / 2) with x = df / (df + t^2), the regularised
    incomplete beta function. It is evaluated in the JVM by the commons-math3
    `Beta.regularizedBeta` that ships with Spark; null in, null out.
    """
    x = F.lit(1.0) * df / (df + t * t)
    beta = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (df / F.lit(2.0)).cast("double"),
        F.lit(0.5),
    )
    return F.when(t.isNull() | df.isNull() | (df <= 0), F.lit(None).cast("double")).otherwise(
        beta.cast("double")
    )


def pearson_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of a Pearson r over n pairs (n - 2 degrees of freedom).

    With t = r * sqrt((n - 2) / (1 - r^2)), x = df / (df + t^2) simplifies to
    1 - r^2, which stays finite at |r| = 1 (p = 0 there).
    """
    df = (n - F.lit(2)).cast("double")
    x = F.lit(1.0) - r * r
    beta = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (df / F.lit(2.0)).cast("double"),
        F.lit(0.5),
    )
    return (
        F.when(r.isNull() | (n <= 2), F.lit(None).cast("double"))
        .when(F.abs(r) >= F.lit(1.0), F.lit(0.0))
        .otherwise(beta.cast("double"))
    )


def coerce_numeric(c: Column) -> Column:
    """Text or number to double; junk text and NaN become null, never an error."""
    d = c.try_cast("double")
    return F.when(~F.isnan(d), d)


def period_bucket(period: Column, windows: dict[str, tuple[int, int]]) -> Column:
    """Label of the first inclusive (first, last) window holding the period, else null."""
    out = None
    for name, (lo, hi) in windows.items():
        out = (F.when(period.between(lo, hi), F.lit(name)) if out is None
               else out.when(period.between(lo, hi), F.lit(name)))
    return out
