"""Columns that are computed once, whatever is done with them later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with ``columns`` evaluated here, for columns that are costly to compute.

    Spark moves a filter below the columns it uses and writes their
    expressions into it, and expressions built on each other multiply that way.
    It doesn't move one below a generator, so the columns come out of one that
    makes one row of each row.
    """
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, F.inline(F.array(F.struct(*columns)))).select(*df.columns)
