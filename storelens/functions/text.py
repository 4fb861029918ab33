"""Parsing of text fields delivered as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: str | Column) -> Column:
    """Integer from text; text that is not a number gives NULL."""
    return _col(c).try_cast("int")


def to_decimal(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Decimal from text, rounded half up to ``scale``; non-numbers give NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def to_date_multi(c: str | Column, formats: tuple[str, ...] = ("M/d/yyyy", "yyyy-MM-dd")) -> Column:
    """First format that parses wins; impossible dates give NULL."""
    col = _col(c)
    return F.coalesce(*[F.try_to_date(col, f) for f in formats])


def to_timestamp_fmt(c: str | Column, fmt: str) -> Column:
    """Zone-less timestamp parsed with ``fmt``; text that does not parse gives NULL.

    The wall time is kept exactly, whatever the session time zone.
    """
    col = _col(c)
    return F.when(F.try_to_timestamp(col, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(col, F.lit(fmt)))


def contains_ignore_case(c: str | Column, needle: str) -> Column:
    """Substring test ignoring ASCII case, as SQL ``LIKE '%needle%'`` in SQLite."""
    escaped = needle.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return _col(c).ilike(f"%{escaped}%")


def split_name(c: str | Column, sep: str = "#") -> tuple[Column, Column]:
    """(part before ``sep``, part after it) of a name like ``Customer#000000001``."""
    col = _col(c)
    return F.split_part(col, F.lit(sep), F.lit(1)), F.split_part(col, F.lit(sep), F.lit(2))
