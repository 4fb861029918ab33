"""Keyed permutations of number ranges as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 3
MAX_STEPS = 64


def permuted(number: Column, size: int, keyed: Callable[..., Column]) -> Column:
    """Where a keyed permutation of 0 .. size - 1 sends ``number``.

    A Feistel network permutes the slightly larger grid of a * b cells; a
    number that lands on a cell beyond ``size`` walks on along its cycle until
    it is back in range. At most a - 1 cells lie beyond, so even the longest
    walk of a small table ends within the steps below, and in a large one each
    step stays outside with a chance under 1 / a.

    ``keyed`` hashes its columns (a round and half of the number) with the
    key to a long.
    """
    a = max(1, int(size ** 0.5))
    b = -(-size // a)

    def network(x: Column) -> Column:
        right = F.pmod(x, F.lit(b))
        halves = F.struct(((x - right) / b).cast("long").alias("left"), right.cast("long").alias("right"))

        def mixed(h: Column, i: Column) -> Column:
            turn = i % 2 == 0
            mask = keyed(i, F.when(turn, h["right"]).otherwise(h["left"]))
            return F.struct(
                F.when(turn, F.pmod(h["left"] + F.pmod(mask, F.lit(a)), F.lit(a))).otherwise(h["left"])
                .cast("long").alias("left"),
                F.when(turn, h["right"]).otherwise(F.pmod(h["right"] + F.pmod(mask, F.lit(b)), F.lit(b)))
                .cast("long").alias("right"))

        rounds = F.array(*[F.lit(i) for i in range(2 * ROUNDS)])
        return F.aggregate(rounds, halves, mixed, lambda h: h["left"] * b + h["right"])

    steps = F.array(*[F.lit(i) for i in range(min(a, MAX_STEPS) + 1)])
    return F.aggregate(steps, number.cast("long"),
                       lambda x, step: F.when((step > 0) & (x < size), x).otherwise(network(x)))
