"""Two rounding rules used by the reports and the database-style views.

* Reports round doubles to two places with ties to even, scaling by 100 first (what a
  floating-point ``round(2)`` does): ``rint(x * 100) / 100``.
* Views round exact ratios half away from zero.  A ratio of integers is rounded with integer
  arithmetic on decimals, so no floating-point or truncated-decimal step can move a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, ties to even, as a floating-point round does."""
    scale = float(10**places)
    return F.rint(x.cast("double") * scale) / scale


def round_whole_half_away(amount: Column) -> Column:
    """Round an amount to a whole number, halves away from zero (10.50 -> 11, -10.50 -> -11)."""
    return F.round(amount, 0).cast("bigint")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative integral decimals a and positive b."""
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def exact_ratio_round(numerator: Column, denominator: Column, places: int, divide_by: int | None = None) -> Column:
    """``round(numerator / denominator, places)`` exactly, halves away from zero, as double.

    Both inputs are integers (or decimals that are whole after scaling by the caller).  The
    result is the rounded value divided by ``divide_by`` (default ``10**places``), computed as
    one correctly rounded double division.  Null when either input is null or the denominator
    is zero.
    """
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    two_scale = F.lit(2 * 10**places).cast(_WIDE)
    q = _floor_div(two_scale * F.abs(n) + F.abs(d), F.lit(2).cast(_WIDE) * F.abs(d))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = sign * q.cast("double") / float(divide_by if divide_by is not None else 10**places)
    return F.when(d.isNotNull() & (d != 0) & n.isNotNull(), value)
