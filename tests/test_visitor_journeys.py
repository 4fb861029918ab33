"""Return survival, channel removal and page test intervals: against SQL, and worked by hand on made-up visits."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from oracle import diff, duck_for, duck_rows, spark_rows
from storelens.jobs import web
from storelens.plans.web import attribution, pages, visitors

SESSIONS = ("website_session_id long, created_at timestamp_ntz, user_id long, is_repeat_session int, "
            "utm_source string, utm_campaign string, http_referer string")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(web.return_survival, visitors.RETURN_SURVIVAL_SQL),
                                     (web.page_test_intervals, pages.PAGE_TEST_INTERVALS_SQL)])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert diff(spark_rows(job(spark, base)), duck_rows(duck_for(base), sql)) == ""


def visit(number: int, day: int, user: int | None, repeat: int = 0, campaign: str | None = None) -> tuple:
    return number, dt.datetime(2014, 1, day, 23, 59), user, repeat, None, campaign, None


def test_survival_worked_by_hand(spark):
    rows = [visit(1, 1, 1), visit(2, 1, 2), visit(3, 2, 3), visit(4, 3, 1, 1), visit(5, 4, 4, 1), visit(6, 9, 4, 1),
            visit(7, 9, 2), visit(8, 10, 5), visit(9, 11, None), visit(4, 3, 1, 1)]
    got = [tuple(r) for r in visitors.return_survival(spark.createDataFrame(rows, SESSIONS)).orderBy("days").collect()]
    # Visitor 1 is back after 2 days, 2 after 8; 3 is watched for 9 days and 5 for 1; 4 was there before.
    assert [r[:3] for r in got] == [(2, 3, 1), (8, 2, 1)]
    assert [r[3] for r in got] == pytest.approx([2 / 3, 1 / 3])


def test_removal_effect_worked_by_hand(spark):
    rows = [visit(1, 1, 1, campaign="brand"), visit(2, 2, 1, campaign="nonbrand"), visit(3, 3, 1, campaign="brand"),
            visit(4, 1, 2, campaign="nonbrand"), visit(5, 1, None, campaign="brand")]
    orders = spark.createDataFrame([(1, 2), (2, 2), (3, 5), (4, 99)], "order_id long, website_session_id long")
    got = attribution.channel_removal_effect(spark.createDataFrame(rows, SESSIONS), orders).collect()
    # Journeys: brand, nonbrand, order; brand, lost; nonbrand, lost. So P = 2/3 * 1/2 * 1/2 + 1/3 * 1/2 = 1/3.
    assert {r[0]: r[1:] for r in got} == {"paid_brand": (2, pytest.approx(0.5)), "paid_nonbrand": (2, pytest.approx(1))}
    none = attribution.channel_removal_effect(spark.createDataFrame(rows, SESSIONS), orders.limit(0)).collect()
    assert [r.removal_effect for r in none] == [None, None]
    assert attribution.channel_removal_effect(spark.createDataFrame([], SESSIONS), orders).count() == 0


def test_moves_are_counted_in_one_pass_over_the_sessions(spark):
    # Visitor 1 has a session without an id, which sorts first, and a repeated row.
    rows = [visit(None, 1, 1, campaign="brand"), visit(2, 2, 1, campaign="nonbrand"), visit(2, 2, 1, campaign="nonbrand"),
            visit(3, 3, 1, campaign="brand"), visit(4, 4, 1, campaign="brand"), visit(5, 1, None, campaign="brand"),
            visit(6, 1, 2)]
    orders = spark.createDataFrame([(1, 2), (2, None), (3, 6)], "order_id long, website_session_id long")
    moves = attribution.channel_moves(spark.createDataFrame(rows, SESSIONS), orders)
    assert sorted(map(tuple, moves.collect()), key=str) == sorted([
        ("paid_brand", "paid_nonbrand", 1), ("paid_nonbrand", "order", 1), ("paid_brand", "paid_brand", 1),
        ("paid_brand", "lost", 1), ("direct_type_in", "order", 1),
        (None, "paid_nonbrand", 1), (None, "paid_brand", 1), (None, "direct_type_in", 1)], key=str)
    assert "http_referer" not in moves._jdf.queryExecution().optimizedPlan().toString()


def test_removal_effect_equals_walks_step_by_step(spark, odd):
    con = duck_for(odd)
    rows = con.execute("""
        SELECT DISTINCT website_session_id, user_id, utm_campaign, http_referer, utm_source,
               website_session_id IN (SELECT website_session_id FROM web_orders) AS placed
        FROM website_sessions WHERE user_id IS NOT NULL ORDER BY user_id, website_session_id""").fetchall()
    begin, moves, sizes = Counter(), defaultdict(Counter), Counter()
    user = before = None
    for _, who, campaign, referer, source, placed in rows:
        group = ("direct_type_in" if referer is None else "organic_search") if campaign is None else {
            "brand": "paid_brand", "nonbrand": "paid_nonbrand"}.get(
                campaign, "paid_social" if source == "socialbook" else "check logic")
        if who != user and before:
            moves[before]["lost"] += 1
        if who != user or before is None:
            begin[group] += 1
        else:
            moves[before][group] += 1
        sizes[group] += 1
        user, before = who, group
        if placed:
            moves[group]["order"] += 1
            before = None
    if before:
        moves[before]["lost"] += 1

    def chance(without=None):
        at, ordered = {g: n / begin.total() for g, n in begin.items() if g != without}, 0.0
        for _ in range(400):
            onward = Counter()
            for group, share in at.items():
                for there, n in moves[group].items():
                    if there == "order":
                        ordered += share * n / sizes[group]
                    elif there not in ("lost", without):
                        onward[there] += share * n / sizes[group]
            at = onward
        return ordered

    got = {r[0]: tuple(r[1:]) for r in web.channel_removal_effect(spark, odd).collect()}
    assert got == {g: (n, pytest.approx(1 - chance(g) / chance())) for g, n in sizes.items()}


def test_an_interval_worked_by_hand(spark):
    from pyspark.sql import functions as F
    rows = [("a", 0)] * 3 + [("a", 1)] + [("b", 1)] * 2 + [("b", 3)] * 2 + [("c", 9)]
    outcomes = spark.createDataFrame(rows, "page string, n int")
    row = pages.difference_interval(outcomes, "page", F.col("n"), "a", "b").first()
    margin = 1.96 * math.sqrt(0.1875 / 4 + 1 / 4)
    assert tuple(row) == pytest.approx((4, 4, 0.25, 2, 1.75, 1.75 - margin, 1.75 + margin))
    empty = pages.difference_interval(outcomes, "page", F.col("n"), "a", "nowhere").first()
    assert tuple(empty) == (4, 0, 0.25, None, None, None, None)
