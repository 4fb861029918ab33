"""The size-dependent joins give the plain join's answer on every path."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import diff, spark_rows
from storelens.operators.joins import join_split_hot_keys, prune_to_keys, semi_join_checked


@pytest.fixture()
def frames(spark):
    # made-up rows: key 1 holds most of them, key 4 has no partner, key None appears on both sides
    big = spark.createDataFrame(
        [(1, i) for i in range(200)] + [(2, 1), (2, 2), (3, 7), (4, 9), (None, 5)], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "n")], "k long, label string")
    return big, small


@pytest.mark.parametrize("limit", [0, 1_000])
def test_semi_join_checked_matches_a_semi_join(frames, limit):
    big, small = frames
    got = semi_join_checked(big, small, ["k"], max_broadcast_keys=limit)
    assert diff(spark_rows(got), spark_rows(big.join(small, "k", "left_semi"))) == ""


@pytest.mark.parametrize("limit", [0, 1_000])
def test_prune_to_keys_only_removes_rows_without_a_key(frames, limit):
    big, small = frames
    got = prune_to_keys(big, small, ["k"], max_broadcast_keys=limit)
    kept = big.join(small, "k", "left_semi")
    assert diff(spark_rows(got.join(small, "k", "left_semi")), spark_rows(kept)) == ""
    assert got.count() in (kept.count(), big.count())


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_join_split_hot_keys_matches_the_plain_join(frames, how, share):
    big, small = frames
    per_key = small.join(big.groupBy("k").agg(F.count("*").alias("n")), "k", "left").fillna(0, ["n"])
    got = join_split_hot_keys(big, per_key, "k", "n", how=how, hot_share=share)
    expected = big.join(per_key, "k", how)
    assert diff(spark_rows(got.select(*expected.columns)), spark_rows(expected)) == ""
