"""Small column-expression helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``round(100 * numerator / denominator, scale)`` as double, NULL on a zero denominator."""
    return F.round(F.lit(100) * F.try_divide(numerator, denominator), scale).cast("double")


def rounded(c: Column, scale: int) -> Column:
    """Half-away-from-zero rounding, returned as double."""
    return F.round(c, scale).cast("double")


def mean_of(total: Column, count: Column) -> Column:
    """Mean from a sum and a count of non-NULL values; NULL when the count is 0."""
    return F.try_divide(total, count)


def flag_count(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def first_match(cases: list[tuple[Column, object]], default: object) -> Column:
    """A ``CASE WHEN`` chain from (condition, value) pairs."""
    expr = None
    for cond, value in cases:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def sum_columns(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def clean_double(c: Column) -> Column:
    """NaN and infinities become NULL, so they neither sort above numbers nor poison sums."""
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None)).otherwise(d)


def round_stored(c: Column, scale: int) -> Column:
    """Round a stored double half away from zero on its scaled binary value.

    Spark's ``round`` on a double rounds the shortest decimal text of the
    value.  Stored coordinates and strengths are rounded here the way most
    SQL engines do it: scale by 10^scale in double arithmetic, round that
    product half away from zero, and scale back, so 1.22515 (whose product
    is exactly 12251.5) becomes 1.2252 and 1.39705 (whose product falls
    just below 13970.5) becomes 1.397.
    """
    s = float(10 ** scale)
    a = F.abs(c.cast("double"))
    p = a * F.lit(s)
    fl = F.floor(p)
    up = (p - fl) >= 0.5
    mag = (fl + F.when(up, F.lit(1)).otherwise(F.lit(0))) / F.lit(s)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.when(c < 0, -mag).otherwise(mag)).cast("double")
