"""Page, funnel and product studies on small made-up visits, with results worked out by hand.

The visits hold repeated rows, null URLs, and views whose order by id differs
from that by time.
"""

from __future__ import annotations

import datetime as dt

import pytest

from storelens.plans.web import pages, products

VIEWS = "website_pageview_id long, website_session_id long, created_at timestamp_ntz, pageview_url string"
SESSIONS = "website_session_id long, created_at timestamp_ntz, utm_source string, utm_campaign string"
ORDERS = ("order_id long, website_session_id long, price_usd decimal(12,2), items_purchased int, "
          "primary_product_id int, created_at timestamp_ntz")
WALRUS, DRAGON = "/the-woolly-walrus", "/the-moss-dragon"


@pytest.fixture()
def table(spark):
    """Make a table from rows whose second-precise times are given as text; its first row is repeated."""

    def make(schema: str, *rows: tuple):
        at = [c.split()[0] for c in schema.split(", ")].index("created_at")
        parsed = [(*r[:at], dt.datetime.fromisoformat(r[at]), *r[at + 1:]) for r in rows]
        return spark.createDataFrame(parsed[:1] + parsed, schema)

    return make


def rows(df) -> dict:
    """Rows by their first column."""
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def paid(i: int, at: str) -> tuple:
    return i, at, "gsearch", "nonbrand"


def order(i: int, session: int, price: str | None, items: int) -> tuple:
    from decimal import Decimal
    return i, session, None if price is None else Decimal(price), items, 1, "2013-01-01"


@pytest.fixture()
def june(table):
    return table(
        VIEWS, (1, 1, "2012-06-01", "/home"), (2, 1, "2012-06-20", "/products"), (3, 2, "2012-06-02", "/home"),
        (5, 3, "2012-06-01", "/home"), (4, 3, "2012-06-03", None), (6, 4, "2012-06-09", "/home"),
        (7, 5, "2012-06-05", "/home?x=1"))


def test_top_pages(june):
    got = [tuple(r) for r in pages.top_pages(june).collect()]
    assert got[0] == ("/home", 3) and set(got[1:]) == {(None, 1), ("/home?x=1", 1)}


def test_entry_pages(june):
    assert rows(pages.entry_pages(june)) == {"/home": (3,), None: (1,), "/home?x=1": (1,)}


def test_bounce_rate_counts_later_views(june):
    assert tuple(pages.bounce_rate(june).first()) == (3, 2, 2 / 3)


def test_page_first_seen_takes_time_and_id_apart(table):
    views = table(VIEWS, (10, 1, "2012-06-20", "/lander-1"), (12, 2, "2012-06-19", "/lander-1"))
    assert rows(pages.page_first_seen(views)) == {
        "/lander-1": (dt.datetime(2012, 6, 19), 10), "/billing-2": (None, None)}


def test_landing_page_test(table):
    sessions = table(SESSIONS, *[paid(i, "2012-06-19") for i in (1, 2, 3, 4, 6)], (5, "2012-06-19", None, None))
    views = table(
        VIEWS,
        (10, 1, "2012-06-19", "/lander-1"), (11, 1, "2012-06-19", "/products"),  # the first view itself is out
        (12, 2, "2012-06-20", "/home"),
        (13, 3, "2012-06-20", "/lander-1"), (20, 3, "2012-08-01", "/products"),  # no bounce: a view after the test
        (14, 4, "2012-07-28", "/home"), (15, 5, "2012-06-20", "/home"),
        (5, 6, "2012-06-21", "/home"), (16, 6, "2012-06-20", "/lander-1"))
    assert rows(pages.landing_page_test(sessions, views)) == {"/home": (1, 1, 1.0), "/lander-1": (2, 0, 0.0)}


def test_landing_page_trend(table):
    sessions = table(SESSIONS, paid(1, "2012-06-01"), paid(2, "2012-06-02"), *[paid(i, "2012-06-05") for i in (3, 4, 5)])
    views = table(
        VIEWS, (9, 1, "2012-06-01", "/home"), (1, 2, "2012-06-02 23:59", "/home"), (2, 2, "2012-06-03 00:01", "/products"),
        (3, 3, "2012-06-05", "/lander-1"), (4, 4, "2012-06-06", "/products"), (5, 4, "2012-06-06", "/lander-1"),
        (6, 5, "2012-06-06", "/products"))
    assert rows(pages.landing_page_trend(sessions, views)) == {
        dt.date(2012, 6, 2): (0.0, 1, 0), dt.date(2012, 6, 3): (1 / 3, 1, 2)}


def test_conversion_funnel(table):
    sessions = table(SESSIONS, paid(1, "2012-08-05"), paid(2, "2012-08-06"), paid(3, "2012-09-05"),
                     (4, "2012-08-06", "gsearch", "brand"))
    views = table(
        VIEWS, (1, 1, "2012-08-05", "/lander-1"), (2, 1, "2012-08-05", "/products"), (3, 1, "2012-08-05", WALRUS),
        (4, 1, "2012-08-05", "/cart"), (5, 1, "2012-09-05 00:00:01", "/shipping"), (6, 2, "2012-08-06", "/products"),
        (7, 2, "2012-08-06", "/products"), (8, 3, "2012-09-05", "/lander-1"), (9, 4, "2012-08-06", "/billing"))
    assert tuple(pages.conversion_funnel(sessions, views).first()) == (1.0, 0.5, 1.0, 0.0, None, None)


def test_billing_page_test_counts_a_visit_under_both_pages(table):
    views = table(
        VIEWS, (5, 2, "2012-10-01", "/billing-2"), (4, 1, "2012-10-02", "/billing"), (6, 2, "2012-10-01", "/billing"),
        (7, 3, "2012-09-30", "/billing"), (8, 4, "2012-11-10", "/billing"))
    orders = table(ORDERS, order(1, 2, "5.00", 1), order(2, 2, None, 1), order(3, 4, "5.00", 1))
    assert rows(pages.billing_page_test(views, orders)) == {"/billing-2": (1, 2, 2.0), "/billing": (2, 2, 1.0)}


def test_pages_after_a_product_follow_ids(table):
    views = table(
        VIEWS, (2, 1, "2013-01-06", WALRUS), (1, 1, "2013-01-07", "/home"), (3, 1, "2013-05-01", "/cart"),
        (10, 2, "2013-04-10", DRAGON), (20, 3, "2013-04-10 00:00:01", DRAGON), (21, 3, "2013-04-11", "/shipping"))
    assert {r.pageview_url for r in products.pages_after(views).collect()} == {"/cart", None}


def test_product_funnel(table):
    views = table(
        VIEWS, (1, 1, "2013-02-01", WALRUS), (2, 1, "2013-02-01", DRAGON), (3, 1, "2013-02-01", "/cart"),
        (4, 1, "2013-02-01", WALRUS), (5, 1, "2013-02-01", "/shipping"), (6, 2, "2013-02-02", "/cart"),
        (7, 2, "2013-02-01", WALRUS), (8, 2, "2013-02-01", "/billing-2"))
    counts = products.product_funnel_counts(views)
    assert rows(counts) == {WALRUS: (2, 1, 1, 1, 0), DRAGON: (1, 1, 1, 0, 0)}
    assert rows(products.product_funnel_rates(counts)) == {WALRUS: (0.5, 1.0, 1.0, 0.0), DRAGON: (1.0, 1.0, 0.0, None)}


def test_cross_sell_impact(table):
    views = table(
        VIEWS, (1, 1, "2013-09-24 23:59", "/cart"), (2, 1, "2013-09-26", "/cart"), (3, 2, "2013-09-25", "/cart"),
        (5, 3, "2013-10-01", "/cart"), (4, 3, "2013-10-02", "/shipping"), (6, 4, "2013-10-26", "/cart"))
    orders = table(ORDERS, order(1, 1, "10.00", 2), order(2, 3, None, 1), order(3, 3, "20.00", 1), order(4, 4, "9.00", 1))
    assert rows(products.cross_sell_impact(views, orders)) == {
        "A. Pre_Cross_Sell": (1, 1, 1.0, 2.0, 10.0, 10.0), "B. Post_Cross_Sell": (2, 0, 0.0, 1.0, 10.0, 10.0)}


def test_portfolio_before_and_after_a_launch(table):
    sessions = table(SESSIONS, paid(1, "2013-11-12"), paid(4, "2013-12-11 23:59:59"), (2, "2013-12-12", None, None),
                     paid(3, "2014-01-12 00:00:01"))
    orders = table(ORDERS, order(1, 1, "10.00", 1), order(2, 1, None, 2), order(3, 2, "8.00", 1), order(4, 3, "7.00", 1))
    assert rows(products.portfolio_pre_post(sessions, orders)) == {
        "A. Pre_Birthday_Launch": (1.0, 5.0, 1.5, 5.0), "B. Post_Birthday_Launch": (1.0, 8.0, 1.0, 8.0)}


def test_refund_rates_count_an_item_once(table, spark):
    items = table("order_item_id long, product_id int, created_at timestamp_ntz", (1, 1, "2014-01-05"), (2, 1, "2014-01-31"),
                  (3, 2, "2014-01-01"), (4, 1, "2014-10-14"))
    refunds = spark.createDataFrame([(1, 1), (2, 1), (3, 99)], "order_item_refund_id long, order_item_id long")
    assert [tuple(r) for r in products.product_refund_rates(items, refunds).collect()] == [
        (2014, 1, 2, 0.5, 1, 0.0, 0, None, 0, None)]
