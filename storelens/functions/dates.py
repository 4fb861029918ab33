"""Date bounds, calendar buckets and period labels.

Bounds follow the SQL convention the studies are written in: a bare date used
as a bound means midnight of that day, so ``before("2012-04-14")`` keeps
``created_at < 2012-04-14 00:00:00`` and ``between_days(a, b)`` keeps
``a 00:00 <= created_at <= b 00:00`` (the rest of day ``b`` is out).
Both compare the raw timestamp with a constant, so the predicate reaches the
Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at_midnight(day: str) -> Column:
    """Timestamp literal for ``day`` 00:00:00, of the columns' zone-less type."""
    return F.lit(day).cast("timestamp_ntz")


def before(ts: str | Column, day: str) -> Column:
    return _col(ts) < at_midnight(day)


def between_days(ts: str | Column, first: str, last: str) -> Column:
    """Inclusive range of midnights, as SQL's BETWEEN on date strings."""
    return _col(ts).between(at_midnight(first), at_midnight(last))


def strictly_between_days(ts: str | Column, first: str, last: str) -> Column:
    c = _col(ts)
    return (c > at_midnight(first)) & (c < at_midnight(last))


def week_sunday(ts: str | Column) -> Column:
    """The Sunday on or before the date of ``ts`` (weeks run Sunday to Saturday)."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_of_year_sunday(ts: str | Column) -> Column:
    """Week number 0-53 counting from the year's first Sunday; days before it are week 0."""
    d = F.to_date(_col(ts))
    return ((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def week_group(ts: str | Column, split_year: bool = False) -> list[Column]:
    """Grouping keys for a Sunday-first week.

    With ``split_year`` a week crossing New Year falls into two groups, keyed by
    (calendar year, week of year); without it one group keyed by its Sunday.
    """
    if split_year:
        return [F.year(_col(ts)).alias("_wk_year"), week_of_year_sunday(ts).alias("_wk_num")]
    return [week_sunday(ts).alias("_wk_sunday")]


def period_label(ts: str | Column, cut: str, before_label: str, after_label: str) -> Column:
    """Name of the period of ``ts``; the cut instant itself belongs to the later period."""
    return F.when(before(ts, cut), F.lit(before_label)).otherwise(F.lit(after_label))


def weekday_monday0(ts: str | Column) -> Column:
    """Day of week with Monday as 0 and Sunday as 6."""
    return F.weekday(_col(ts))
