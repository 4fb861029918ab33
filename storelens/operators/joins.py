"""Joins whose strategy depends on a measured size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import ensure_checkpoint_dir

# Key rows a semi join may broadcast: 2 million keys of a few bytes each stay
# far below executor memory on every node.
MAX_BROADCAST_KEYS = 2_000_000


def computed_once(keys: DataFrame) -> DataFrame:
    """``keys`` written to the shared checkpoint folder, for a set that is found in a large table and used repeatedly.

    Counting a set, pruning other tables to it and joining it would each scan
    that table again.
    """
    ensure_checkpoint_dir(keys.sparkSession)
    return keys.checkpoint(eager=True)


def semi_join_checked(rows: DataFrame, keys: DataFrame, on: Sequence[str],
                      max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``rows`` whose ``on`` values appear in ``keys``.

    ``keys`` is counted first. Up to ``max_broadcast_keys`` rows it is
    broadcast, so ``rows`` is filtered where it lies and a hot key of
    ``rows`` is never shuffled to one task. Beyond that the join is a
    shuffled semi join, where adaptive execution splits skewed partitions.
    """
    distinct_keys = keys.select(*on).distinct()
    if distinct_keys.count() <= max_broadcast_keys:
        return rows.join(F.broadcast(distinct_keys), list(on), "left_semi")
    return rows.join(distinct_keys, list(on), "left_semi")


def join_split_hot_keys(big: DataFrame, per_key: DataFrame, on: str | Sequence[str], weight: str,
                        how: str = "inner", hot_share: float = 0.001, null_safe: bool = False) -> DataFrame:
    """``big.join(per_key, on, how)`` without sending a hot key's rows to one task.

    ``per_key`` has one row per key and a column ``weight`` counting the rows
    ``big`` holds for that key. Keys whose weight exceeds ``hot_share`` of the
    total are hot: there are at most ``1 / hot_share`` of them, so their
    ``per_key`` rows are broadcast and the hot rows of ``big`` are joined
    where they lie. All other keys take the ordinary shuffled join.
    ``how`` is ``inner`` or ``left``. With ``null_safe``, a null key matches a
    null key; otherwise it matches nothing.
    """
    on = [on] if isinstance(on, str) else list(on)
    total = per_key.select(F.sum(weight)).scalar()
    hot = per_key.where(F.col(weight) > total * F.lit(hot_share))
    hot_keys = F.broadcast(hot.select(*on))

    def joined(left: DataFrame, right: DataFrame, kind: str) -> DataFrame:
        if not null_safe:
            return left.join(right, on, kind)
        named = right.withColumnsRenamed({c: f"_key_{c}" for c in on})
        equal = [left[c].eqNullSafe(named[f"_key_{c}"]) for c in on]
        return left.join(named, equal, kind).drop(*[f"_key_{c}" for c in on])

    cold = joined(joined(big, hot_keys, "left_anti"), per_key, how)
    warm = joined(joined(big, hot_keys, "left_semi"), F.broadcast(hot), how)
    return cold.unionByName(warm)


def prune_to_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str],
                  max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Drop rows whose ``on`` values are not in ``keys``, when that is cheap; an optimization only.

    For callers whose later steps keep only those keys anyway. When the
    counted key set is small it is broadcast and ``rows`` is filtered where it
    lies, before any shuffle. Otherwise ``rows`` is returned unchanged: a
    shuffled semi join would move every row, more than the caller's own
    partial aggregate does.
    """
    distinct_keys = keys.select(*on).distinct()
    if distinct_keys.count() <= max_broadcast_keys:
        return rows.join(F.broadcast(distinct_keys), list(on), "left_semi")
    return rows
