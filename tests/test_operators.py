"""Operators and queries without reference SQL, checked against brute force.

Inputs are small tables built here, with a hot key, NULL keys, ties and
repeated rows, plus the shipped datasets for the approximate reports.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from storelens.functions.dates import week_sunday
from storelens.operators.ranking import row_numbers
from storelens.operators.running import running_totals
from storelens.plans.web import attribution, kpis, visitors
from storelens.plans.web.visitors import channel_group
from storelens.sources.catalog import WebTables

SESSION_SCHEMA = ("website_session_id long, created_at timestamp_ntz, user_id long, is_repeat_session int, "
                  "utm_source string, utm_campaign string, utm_content string, device_type string, "
                  "http_referer string")
ORDER_SCHEMA = ("order_id long, created_at timestamp_ntz, website_session_id long, user_id long, "
                "primary_product_id int, items_purchased int, price_usd decimal(12,2), cogs_usd decimal(12,2)")


def ts(day: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2014, 1, day, 0, 0) + dt.timedelta(minutes=minute)


def test_running_totals_match_cumulative_sums(spark):
    # one hot key holding most rows, a NULL key, and a tie in the order column
    rows = [(1, i // 3, 1) for i in range(300)] + [(2, 5, 2), (2, 1, 3), (None, 1, 4), (None, 2, 5)]
    df = spark.createDataFrame(rows, "k long, t long, v long").withColumn("id", F.monotonically_increasing_id())
    got = running_totals(df, ["k"], ["t", "id"], ["v"], slices=6).toPandas()
    exp = df.toPandas().sort_values(["t", "id"])
    exp["running_v"] = exp.groupby(exp["k"].fillna(-1), sort=False)["v"].cumsum()
    merged = got.merge(exp[["id", "running_v"]], on="id", suffixes=("", "_exp"))
    assert len(merged) == len(rows)
    assert (merged["running_v"] == merged["running_v_exp"]).all()


def test_row_numbers_are_a_gapless_sort_order(spark):
    rows = [(f"n{(i * 7919) % 101:03d}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "name string, id long")
    got = row_numbers(df, [F.asc("name"), F.asc("id")], "rk").toPandas().sort_values("rk")
    exp = df.toPandas().sort_values(["name", "id"]).reset_index(drop=True)
    assert list(got["rk"]) == list(range(1, 501))
    assert list(got["id"]) == list(exp["id"])


def _brute_attribution(sessions: pd.DataFrame, orders: pd.DataFrame) -> pd.DataFrame:
    s = sessions.drop_duplicates("website_session_id")
    out = []
    for o in orders.drop_duplicates("order_id").itertuples():
        own = s[s.website_session_id == o.website_session_id]
        if own.empty:
            continue
        own = own.iloc[0]
        if pd.isna(own.user_id):
            journey = s[s.website_session_id == own.website_session_id]
        else:
            mine = s[s.user_id == own.user_id]
            earlier = (mine.created_at < own.created_at) | (
                (mine.created_at == own.created_at) & (mine.website_session_id <= own.website_session_id))
            journey = mine[earlier]
        n = len(journey)
        for ch, cnt in journey.channel.value_counts().items():
            out.append((o.order_id, ch, cnt, n, cnt / n, ch == own.channel))
    return pd.DataFrame(out, columns=["order_id", "channel_group", "touch_sessions", "journey_sessions",
                                      "credit", "is_last_touch"])


def _attribution_matches(spark, sessions_df, orders_df):
    got = attribution.visitor_journey_attribution(sessions_df, orders_df).toPandas()
    s = sessions_df.withColumn("channel", channel_group()).toPandas()
    exp = _brute_attribution(s, orders_df.toPandas())
    keys = ["order_id", "channel_group"]
    got = got.sort_values(keys).reset_index(drop=True)
    exp = exp.sort_values(keys).reset_index(drop=True)
    assert len(got) == len(exp)
    assert list(got["order_id"]) == list(exp["order_id"])
    assert list(got["channel_group"]) == list(exp["channel_group"])
    assert list(got["touch_sessions"]) == list(exp["touch_sessions"])
    assert list(got["journey_sessions"]) == list(exp["journey_sessions"])
    assert list(got["is_last_touch"]) == list(exp["is_last_touch"])
    assert all(math.isclose(a, b) for a, b in zip(got["credit"], exp["credit"]))
    sums = got.groupby("order_id")["credit"].sum()
    assert all(math.isclose(v, 1.0) for v in sums)


def test_attribution_on_built_journeys(spark):
    # made-up visits: user 7 is a heavy visitor, user 8 buys twice, one visitor has no id,
    # session 3 is repeated and session 12 is a tie in time with session 11
    sessions = [
        (1, ts(1), 7, 0, "gsearch", "nonbrand", None, "desktop", "ref"),
        (2, ts(2), 7, 1, None, None, None, "desktop", None),
        (3, ts(3), 7, 1, "bsearch", "brand", None, "mobile", "ref"),
        (3, ts(3), 7, 1, "bsearch", "brand", None, "mobile", "ref"),
        (4, ts(4), 8, 0, "socialbook", "pilot", None, "mobile", "ref"),
        (5, ts(5), 8, 1, None, None, None, "desktop", "ref"),
        (6, ts(6), None, 0, "gsearch", "nonbrand", None, "desktop", "ref"),
        (11, ts(9, 5), 9, 0, "gsearch", "nonbrand", None, "desktop", "ref"),
        (12, ts(9, 5), 9, 1, None, None, None, "desktop", None),
    ] + [(100 + i, ts(10, i), 7, 1, "gsearch", "brand", None, "desktop", "ref") for i in range(40)]
    orders = [
        (1, ts(3), 3, 7, 1, 1, Decimal("49.99"), Decimal("19.49")),
        (2, ts(4), 4, 8, 1, 1, Decimal("10.00"), Decimal("4.00")),
        (3, ts(5), 5, 8, 2, 2, None, Decimal("4.00")),
        (4, ts(6), 6, None, 1, 1, Decimal("20.00"), Decimal("8.00")),
        (5, ts(9, 5), 12, 9, 1, 1, Decimal("30.00"), Decimal("9.00")),
        (6, ts(10, 39), 139, 7, 1, 1, Decimal("30.00"), Decimal("9.00")),
        (7, ts(11), 999, 7, 1, 1, Decimal("30.00"), Decimal("9.00")),
    ]
    _attribution_matches(spark, spark.createDataFrame(sessions, SESSION_SCHEMA),
                         spark.createDataFrame(orders, ORDER_SCHEMA))


def test_attribution_on_odd_rows(spark, odd):
    t = WebTables(spark, odd)
    _attribution_matches(spark, t.sessions, t.orders)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_daily_visitors_within_bounds(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sessions = WebTables(spark, base).sessions
    got = kpis.approx_daily_visitors(sessions)
    exact = (sessions.groupBy(F.to_date("created_at").alias("visit_date"), "device_type")
             .agg(F.count_distinct("user_id").alias("exact")))
    cond = ((got.visit_date == exact.visit_date)
            & got.device_type.eqNullSafe(exact.device_type))
    rows = got.join(exact, cond, "full").select(got.visitors, exact.exact).collect()
    assert rows
    for r in rows:
        assert r.visitors is not None and r.exact is not None
        if r.exact < 100:
            assert r.visitors == r.exact
        else:
            assert abs(r.visitors - r.exact) <= 0.06 * r.exact


def test_approx_session_length_quantiles_rank_error(spark, sf001):
    pv = WebTables(spark, sf001).pageviews
    got = {(r.landing_page, r.month): r for r in kpis.approx_session_length_quantiles(pv).collect()}
    per = kpis.session_views(pv).select(
        "landing_page", F.trunc("landing_at", "month").alias("month"), "pages").toPandas()
    assert got
    for (page, month), grp in per.groupby(["landing_page", "month"], dropna=False):
        page = None if pd.isna(page) else page
        r = got[(page, month)]
        values = sorted(grp["pages"])
        n = len(values)
        assert r.sessions == n
        for q, v in ((0.5, r.p50_pages), (0.9, r.p90_pages)):
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_weekly_landing_bounce_weeks_start_on_sunday(spark):
    # made-up views across New Year: 2013-12-31 is a Tuesday, 2014-01-05 a Sunday
    rows = [(1, dt.datetime(2013, 12, 31, 23, 0), 10, "/home"),
            (2, dt.datetime(2014, 1, 5, 0, 0), 11, "/home"),
            (3, dt.datetime(2014, 1, 5, 0, 1), 11, "/cart"),
            (4, dt.datetime(2014, 1, 4, 12, 0), 12, None)]
    pv = spark.createDataFrame(rows, "website_pageview_id long, created_at timestamp_ntz, "
                                     "website_session_id long, pageview_url string")
    got = {(r.week_start, r.landing_page): (r.sessions, r.bounced)
           for r in kpis.weekly_landing_bounce(pv).collect()}
    assert got == {(dt.date(2013, 12, 29), "/home"): (1, 1),
                   (dt.date(2014, 1, 5), "/home"): (1, 0),
                   (dt.date(2013, 12, 29), None): (1, 1)}


def test_channel_credit_summary_adds_up_to_the_attributed_orders(spark, odd):
    t = WebTables(spark, odd)
    rows = attribution.visitor_journey_attribution(t.sessions, t.orders)
    summary = attribution.channel_credit_summary(rows).collect()
    orders = rows.select("order_id").distinct().count()
    assert math.isclose(sum(r.credited_orders for r in summary), orders)
    assert sum(r.last_touch_orders for r in summary) == orders
    priced = (rows.where(F.col("credited_revenue").isNotNull()).select("order_id").distinct()
              .join(t.orders.dropDuplicates(["order_id"]), "order_id")
              .agg(F.sum("price_usd")).first()[0])
    assert math.isclose(sum(r.credited_revenue or 0.0 for r in summary), float(priced or 0), rel_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_visitors_count_each_visitor_once_per_week(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    sessions = WebTables(spark, base).sessions
    got = kpis.weekly_visitors(kpis.daily_visitor_sketches(sessions))
    exact = (sessions.groupBy(week_sunday("created_at").alias("week_start"), "device_type")
             .agg(F.count_distinct("user_id").alias("exact")))
    cond = (got.week_start == exact.week_start) & got.device_type.eqNullSafe(exact.device_type)
    rows = got.join(exact, cond, "full").select(got.visitors, exact.exact).collect()
    assert rows
    for r in rows:
        assert r.visitors is not None and r.exact is not None
        if r.exact < 100:
            assert r.visitors == r.exact
        else:
            assert abs(r.visitors - r.exact) <= 0.06 * r.exact


def test_repeat_visits_with_a_hot_visitor(spark):
    # made-up visits: user 7 holds a third of all sessions, the others a few each
    n = 3000
    sessions = (spark.range(n).select(
        (F.col("id") + 1).alias("website_session_id"),
        (F.lit(dt.datetime(2014, 2, 1)).cast("timestamp_ntz")
         + F.make_dt_interval(F.lit(0), F.lit(0), F.col("id"))).alias("created_at"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 200 + 100).alias("user_id"),
        F.when(F.col("id") < 300, 0).otherwise(1).alias("is_repeat_session"),
        F.lit("gsearch").alias("utm_source"), F.lit("nonbrand").alias("utm_campaign"),
        F.lit(None).cast("string").alias("utm_content"), F.lit("desktop").alias("device_type"),
        F.lit(None).cast("string").alias("http_referer")))
    got = visitors.repeat_visit_distribution(sessions)
    plan = got._jdf.queryExecution().executedPlan().toString()
    # Sessions are counted within slices, of which a hot visitor has many; no join or window takes all of theirs.
    assert "_local_new" in plan and "windowspecdefinition(_slice" in plan
    assert all("_slice" in line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line
               and "is_repeat_session" in line)
    pdf = sessions.toPandas()
    firsts = pdf[pdf.is_repeat_session == 0].groupby("user_id").website_session_id.min()
    counts = {u: int(((pdf.user_id == u) & (pdf.is_repeat_session == 1)
                      & (pdf.website_session_id > f)).sum()) for u, f in firsts.items()}
    expected = pd.Series(list(counts.values())).value_counts().to_dict()
    assert {r.repeat_sessions: r.users for r in got.collect()} == expected
    assert max(counts.values()) > n / 4
