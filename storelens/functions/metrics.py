"""Ratios, rounding and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as DOUBLE, NULL when the denominator is 0 or NULL.

    Both sides are exact totals (counts or decimal sums); the division happens
    once, in double precision, and is not rounded.
    """
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_up(x: str | Column, digits: int = 0) -> Column:
    """Round half away from zero, Spark's ``round`` semantics."""
    return F.round(_col(x), digits)
