"""Exact rounding helpers.

Shares and averages are rounded half away from zero on exact values, while
rank fractions are rounded half to even in double precision. Mixing the two
changes results on exact halves (23/40 of 100 is 57.5 and must become 58), so
each helper states which rule it applies. The exact helpers use integer
arithmetic only: no decimal division, whose fixed result scale would round a
value like 57.4999996 up to 57.5 before the final rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(x: Column, y: Column) -> Column:
    """Floor division of non-negative longs x by positive longs y, exactly."""
    return ((x - F.pmod(x, y)) / y).cast("long")


def ratio_half_up(numerator: Column | str, denominator: Column | str, factor: int = 1) -> Column:
    """round(factor * a / b) half away from zero, exactly, as a long.

    NULL when either side is NULL or b is 0.
    """
    a = _col(numerator).cast("long")
    b = _col(denominator).cast("long")
    mag = _div(F.lit(2 * factor) * F.abs(a) + F.abs(b), F.lit(2) * F.abs(b))
    signed = F.when((a < 0) != (b < 0), -mag).otherwise(mag)
    return F.when(b != 0, signed)


def percent_half_up(numerator: Column | str, denominator: Column | str) -> Column:
    """round(100 * a / b) half away from zero: 1/8 gives 13, 23/40 gives 58."""
    return ratio_half_up(numerator, denominator, 100)


def mean_half_up(total: Column | str, count: Column | str, scale: int = 0) -> Column:
    """Exact mean total / count rounded half away from zero to ``scale`` places.

    A whole-number result is a long; otherwise a decimal with ``scale`` places.
    """
    units = ratio_half_up(total, count, 10 ** scale)
    if scale == 0:
        return units
    return (units.cast("decimal(30,0)") / F.lit(10 ** scale)).cast(f"decimal(10,{scale})")


def bround_double(c: Column | str) -> Column:
    """Round a double half to even to a whole number and return it as a long."""
    return F.bround(_col(c).cast("double"), 0).cast("long")
