"""Exact rounding and text formats for report values.

Rounding is done in integers so that a value exactly half-way always goes up
(away from zero), whatever the number of rows: decimal averages carry only six
places, and rounding those again can round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """A two-place decimal as a whole number of cents (long)."""
    return (_c(c) * 100).cast("long")


def pct_half_up(part: str | Column, whole: str | Column) -> Column:
    """100 × part / whole, rounded half up to two places, as double; null when whole is 0 or null."""
    k, n = _c(part).cast("long"), _c(whole).cast("long")
    q = F.try_divide(F.lit(20000) * k + n, F.lit(2) * n)
    return F.when(n > 0, F.floor(q) / F.lit(100.0))


def mean_cents_half_up(sum_cents: str | Column, n: str | Column) -> Column:
    """Exact mean of values given as a sum of cents over a count, half away from zero, as double."""
    s, n = _c(sum_cents).cast("long"), _c(n).cast("long")
    magnitude = F.floor((F.lit(2) * F.abs(s) + n) / (F.lit(2) * n))
    return F.when(n > 0, F.signum(s) * magnitude / F.lit(100.0))


def ratio(part: str | Column, whole: str | Column) -> Column:
    """Unrounded part / whole as double; null when whole is 0 or null."""
    return F.try_divide(_c(part).cast("double"), _c(whole).cast("double"))


def ratio_or_zero(part: str | Column, whole: str | Column) -> Column:
    return F.coalesce(ratio(part, whole), F.lit(0.0))


def percent_text(rate_pct: str | Column) -> Column:
    """A percentage already rounded to two places, as text such as '26.54%'."""
    return F.concat(F.format_string("%.2f", _c(rate_pct)), F.lit("%"))


def money_text(amount: str | Column, places: int = 2) -> Column:
    """Money as '$1,669,570.20': thousands commas, rounded half up first."""
    return F.concat(F.lit("$"), F.format_number(F.round(_c(amount).cast("decimal(38,10)"), places), places))


def thousands(n: str | Column) -> Column:
    """A whole number with comma thousands separators."""
    return F.format_number(_c(n).cast("long"), 0)
