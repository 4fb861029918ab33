"""Aggregate expressions with exact semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.metrics import ratio


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as DOUBLE: exact sum divided once by the count.

    For DECIMAL inputs this avoids the rounding of a decimal ``avg`` to six
    places; NULL when there are no values.
    """
    col = F.col(c) if isinstance(c, str) else c
    return ratio(F.sum(col), F.count(col))
