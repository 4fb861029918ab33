"""Product analyses: sales and margin, launches, pathing, funnels, cross-sell, refunds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.dates import (
    at_midnight, before, between_days, period_label, strictly_between_days,
)
from storelens.functions.metrics import ratio
from storelens.operators.joins import prune_to_keys
from storelens.operators.web import PAGEVIEW, SESSION, URL, order_totals, session_orders


def monthly_sales_margin(orders: DataFrame, end: str = "2013-01-04") -> DataFrame:
    """Orders, revenue and margin (price minus cost of goods) per month of the order."""
    o = orders.where(before("created_at", end)).dropDuplicates(["order_id"])
    return o.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month")).agg(
        F.count("*").alias("number_of_sales"),
        F.sum("price_usd").alias("total_revenue"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).cast("decimal(22,2)").alias("total_margin"),
    )


MONTHLY_SALES_MARGIN_SQL = """
WITH o AS (SELECT DISTINCT * FROM web_orders WHERE created_at < TIMESTAMP '2013-01-04')
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       COUNT(DISTINCT order_id) AS number_of_sales,
       SUM(price_usd) AS total_revenue, SUM(price_usd - cogs_usd) AS total_margin
FROM o GROUP BY 1, 2
"""


def product_launch_trend(sessions: DataFrame, orders: DataFrame, first: str = "2012-04-01",
                         last: str = "2013-04-03", products: Sequence[int] = (1, 2),
                         product_names: Sequence[str] = ("product_one_orders", "product_two_orders"),
                         ) -> DataFrame:
    """Monthly orders, conversion, revenue per session and orders per primary product."""
    so = session_orders(sessions.where(between_days("created_at", first, last)), orders, products)
    return so.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month")).agg(
        F.sum("orders").cast("bigint").alias("orders"),
        ratio(F.sum("orders"), F.count("*")).alias("conv_rate"),
        ratio(F.sum("revenue"), F.count("*")).alias("revenue_per_session"),
        *[F.sum(f"product_{p}_orders").cast("bigint").alias(name)
          for p, name in zip(products, product_names)],
    )


PRODUCT_LAUNCH_TREND_SQL = """
WITH s AS (SELECT DISTINCT website_session_id, created_at FROM website_sessions
           WHERE created_at BETWEEN TIMESTAMP '2012-04-01' AND TIMESTAMP '2013-04-03'),
o AS (SELECT DISTINCT order_id, website_session_id, primary_product_id, price_usd FROM web_orders)
SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(month(s.created_at) AS INTEGER) AS month,
       COUNT(DISTINCT o.order_id) AS orders,
       COUNT(DISTINCT o.order_id)::DOUBLE / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS conv_rate,
       SUM(o.price_usd)::DOUBLE / NULLIF(COUNT(DISTINCT s.website_session_id), 0)
         AS revenue_per_session,
       COUNT(DISTINCT CASE WHEN o.primary_product_id = 1 THEN o.order_id END) AS product_one_orders,
       COUNT(DISTINCT CASE WHEN o.primary_product_id = 2 THEN o.order_id END) AS product_two_orders
FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2
"""

PRODUCT_PAGES = {"to_p1": "/the-woolly-walrus", "to_p2": "/the-moss-dragon"}


def product_pathing(pageviews: DataFrame, hub: str = "/products",
                    targets: dict[str, str] | None = None, launch: str = "2013-01-06",
                    after_day: str = "2012-10-06", before_day: str = "2013-04-06",
                    labels: tuple[str, str] = ("A. Pre_Product_2", "B. Post_Product_2")) -> DataFrame:
    """Clicks from the product list to each product page, before and after a launch.

    Flags use the session's views inside the scope; the periods use all its
    views, so a session spanning the launch counts in both. ``sessions`` saw
    the hub page; ``w_next_pg`` and the targets' columns don't require it.
    """
    targets = targets or PRODUCT_PAGES
    in_scope = strictly_between_days("created_at", after_day, before_day)
    url = F.col(URL)

    def seen(cond):
        return F.max(F.when(in_scope & cond, 1).otherwise(0))

    seen_sessions = pageviews.where(url.isin([hub, *targets.values()]) & in_scope).select(SESSION)
    per_session = prune_to_keys(pageviews, seen_sessions, [SESSION]).groupBy(SESSION).agg(
        seen(url == hub).alias("saw_hub"),
        seen(url.isin(list(targets.values()))).alias("w_next_pg"),
        *[seen(url == page).alias(name) for name, page in targets.items()],
        F.max(F.col("created_at") < at_midnight(launch)).alias("in_pre"),
        F.max(F.col("created_at") >= at_midnight(launch)).alias("in_post"),
    ).where((F.col("saw_hub") == 1) | (F.col("w_next_pg") == 1))
    periods = per_session.select(
        F.explode(F.filter(F.array(F.when(F.col("in_pre"), F.lit(labels[0])),
                                   F.when(F.col("in_post"), F.lit(labels[1]))),
                           lambda x: x.isNotNull())).alias("time_period"),
        "saw_hub", "w_next_pg", *targets)
    cols = ["time_period", "sessions", "w_next_pg",
            ratio("w_next_pg", "sessions").alias("pct_w_next_pg")]
    for name in targets:
        cols += [name, ratio(name, "sessions").alias(f"pct_{name}")]
    return periods.groupBy("time_period").agg(
        F.sum("saw_hub").cast("bigint").alias("sessions"), F.sum("w_next_pg").cast("bigint").alias("w_next_pg"),
        *[F.sum(n).cast("bigint").alias(n) for n in targets]).select(*cols)


PRODUCT_PATHING_SQL = """
WITH v AS (
  SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews
  WHERE created_at > TIMESTAMP '2012-10-06' AND created_at < TIMESTAMP '2013-04-06'
),
hub AS (
  SELECT website_session_id, MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS saw_hub FROM v
  WHERE pageview_url IN ('/products', '/the-woolly-walrus', '/the-moss-dragon') GROUP BY website_session_id
),
per AS (
  SELECT DISTINCT website_session_id,
         CASE WHEN created_at < TIMESTAMP '2013-01-06' THEN 'A. Pre_Product_2'
              ELSE 'B. Post_Product_2' END AS time_period
  FROM website_pageviews
),
x AS (
  SELECT per.time_period, hub.saw_hub,
    (SELECT COUNT(*) FROM v WHERE v.website_session_id = hub.website_session_id
       AND v.pageview_url IN ('/the-woolly-walrus', '/the-moss-dragon')) > 0 AS nxt,
    (SELECT COUNT(*) FROM v WHERE v.website_session_id = hub.website_session_id
       AND v.pageview_url = '/the-woolly-walrus') > 0 AS p1,
    (SELECT COUNT(*) FROM v WHERE v.website_session_id = hub.website_session_id
       AND v.pageview_url = '/the-moss-dragon') > 0 AS p2
  FROM hub JOIN per ON per.website_session_id = hub.website_session_id
)
SELECT time_period, SUM(saw_hub)::BIGINT AS sessions,
       COUNT(CASE WHEN nxt THEN 1 END) AS w_next_pg,
       COUNT(CASE WHEN nxt THEN 1 END)::DOUBLE / NULLIF(SUM(saw_hub), 0) AS pct_w_next_pg,
       COUNT(CASE WHEN p1 THEN 1 END) AS to_p1,
       COUNT(CASE WHEN p1 THEN 1 END)::DOUBLE / NULLIF(SUM(saw_hub), 0) AS pct_to_p1,
       COUNT(CASE WHEN p2 THEN 1 END) AS to_p2,
       COUNT(CASE WHEN p2 THEN 1 END)::DOUBLE / NULLIF(SUM(saw_hub), 0) AS pct_to_p2
FROM x GROUP BY time_period
"""

ANCHOR_PAGES = ("/the-woolly-walrus", "/the-moss-dragon")


def pages_after(pageviews: DataFrame, anchors: Sequence[str] = ANCHOR_PAGES,
                first: str = "2013-01-06", last: str = "2013-04-10") -> DataFrame:
    """Distinct URLs viewed after an anchor page in the same session (any date).

    One NULL row stands for anchors that are their session's last view.
    Pageviews are first reduced to the last view id of each (session, URL),
    map-side, so a session with very many views (a crawler) joins the anchor
    sessions as a handful of rows rather than all its raw views.
    """
    anchor = pageviews.where(F.col(URL).isin(list(anchors)) & between_days("created_at", first, last))
    per_session = anchor.groupBy(SESSION).agg(F.min(PAGEVIEW).alias("min_anchor"),
                                              F.max(PAGEVIEW).alias("max_anchor"))
    per_url = (prune_to_keys(pageviews, per_session, [SESSION])
               .groupBy(SESSION, URL).agg(F.max(PAGEVIEW).alias("last_id")))
    views = per_url.join(per_session, SESSION)
    later = views.where(F.col("last_id") > F.col("min_anchor")).select(URL)
    dead_end = (
        views.groupBy(SESSION)
        .agg(F.max("last_id").alias("last_id"), F.max("max_anchor").alias("max_anchor"))
        .where(F.col("max_anchor") >= F.col("last_id"))
        .select(F.lit(None).cast("string").alias(URL))
    )
    return later.unionByName(dead_end).distinct()


PAGES_AFTER_PRODUCT_SQL = """
WITH a AS (
  SELECT DISTINCT website_pageview_id, website_session_id FROM website_pageviews
  WHERE pageview_url IN ('/the-woolly-walrus', '/the-moss-dragon')
    AND created_at BETWEEN TIMESTAMP '2013-01-06' AND TIMESTAMP '2013-04-10'
)
SELECT DISTINCT p.pageview_url
FROM a LEFT JOIN website_pageviews p
  ON p.website_session_id = a.website_session_id AND p.website_pageview_id > a.website_pageview_id
"""

PRODUCT_STEPS = {
    "to_cart": "/cart",
    "to_shipping": "/shipping",
    "to_billing": "/billing-2",
    "to_thankyou": "/thank-you-for-your-order",
}


def product_funnel_counts(pageviews: DataFrame, anchors: Sequence[str] = ANCHOR_PAGES,
                          steps: dict[str, str] | None = None, first: str = "2013-01-06",
                          last: str = "2013-04-10") -> DataFrame:
    """Per product page seen, (session, product) pairs that later reached each step.

    One aggregate per session gives the lowest in-scope view id of each anchor
    page and the highest view id of each step page; a step counts when its
    highest id exceeds the anchor's lowest id.
    """
    steps = steps or PRODUCT_STEPS
    url = F.col(URL)
    in_scope = between_days("created_at", first, last)
    anchor_sessions = pageviews.where(url.isin(list(anchors)) & in_scope).select(SESSION)
    per_session = prune_to_keys(pageviews, anchor_sessions, [SESSION]).groupBy(SESSION).agg(
        *[F.min(F.when((url == a) & in_scope, F.col(PAGEVIEW))).alias(f"a{i}")
          for i, a in enumerate(anchors)],
        *[F.max(F.when(url == s, F.col(PAGEVIEW))).alias(name) for name, s in steps.items()],
    )
    pairs = per_session.select(
        F.explode(F.array(*[F.struct(F.lit(a).alias("product_seen"), F.col(f"a{i}").alias("anchor_id"))
                            for i, a in enumerate(anchors)])).alias("p"),
        *steps,
    ).where(F.col("p.anchor_id").isNotNull())
    return pairs.groupBy(F.col("p.product_seen").alias("product_seen")).agg(
        F.count("*").alias("sessions"),
        *[F.count_if(F.col(name) > F.col("p.anchor_id")).alias(name) for name in steps])


PRODUCT_FUNNEL_COUNTS_SQL = """
WITH a AS (
  SELECT website_session_id, pageview_url AS product_seen, MIN(website_pageview_id) AS aid
  FROM website_pageviews
  WHERE pageview_url IN ('/the-woolly-walrus', '/the-moss-dragon')
    AND created_at BETWEEN TIMESTAMP '2013-01-06' AND TIMESTAMP '2013-04-10'
  GROUP BY 1, 2
),
j AS (
  SELECT a.website_session_id, a.product_seen,
    MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS c,
    MAX(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS s,
    MAX(CASE WHEN p.pageview_url = '/billing-2' THEN 1 ELSE 0 END) AS b,
    MAX(CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS t
  FROM a LEFT JOIN website_pageviews p
    ON p.website_session_id = a.website_session_id AND p.website_pageview_id > a.aid
  GROUP BY 1, 2
)
SELECT product_seen, COUNT(*) AS sessions, SUM(c)::BIGINT AS to_cart, SUM(s)::BIGINT AS to_shipping,
       SUM(b)::BIGINT AS to_billing, SUM(t)::BIGINT AS to_thankyou
FROM j GROUP BY product_seen
"""


def product_funnel_rates(counts: DataFrame) -> DataFrame:
    """Rates of adjacent steps of :func:`product_funnel_counts`."""
    return counts.select(
        "product_seen",
        ratio("to_cart", "sessions").alias("product_click_rt"),
        ratio("to_shipping", "to_cart").alias("cart_click_rt"),
        ratio("to_billing", "to_shipping").alias("shipping_click_rt"),
        ratio("to_thankyou", "to_billing").alias("billing_click_rt"),
    )


PRODUCT_FUNNEL_RATES_SQL = "WITH k AS (" + PRODUCT_FUNNEL_COUNTS_SQL + """)
SELECT product_seen,
       to_cart::DOUBLE / NULLIF(sessions, 0) AS product_click_rt,
       to_shipping::DOUBLE / NULLIF(to_cart, 0) AS cart_click_rt,
       to_billing::DOUBLE / NULLIF(to_shipping, 0) AS shipping_click_rt,
       to_thankyou::DOUBLE / NULLIF(to_billing, 0) AS billing_click_rt
FROM k
"""


def cross_sell_impact(pageviews: DataFrame, orders: DataFrame, page: str = "/cart",
                      change: str = "2013-09-25", first: str = "2013-08-25", last: str = "2013-10-25",
                      labels: tuple[str, str] = ("A. Pre_Cross_Sell", "B. Post_Cross_Sell")) -> DataFrame:
    """Cart click-through and order value before and after a change to the cart page.

    Each cart session is placed by its first in-scope cart view; any later
    view of the session is a click-through.
    """
    cart = (F.col(URL) == page) & between_days("created_at", first, last)
    cart_id = F.when(cart, F.col(PAGEVIEW))
    cart_sessions = pageviews.where(cart).select(SESSION)
    per_session = (
        prune_to_keys(pageviews, cart_sessions, [SESSION]).groupBy(SESSION)
        .agg(F.min(cart_id).alias("cart_id"), F.min_by("created_at", cart_id).alias("cart_at"),
             F.max(PAGEVIEW).alias("last_id"))
        .where(F.col("cart_id").isNotNull())
        .select(SESSION, period_label("cart_at", change, *labels).alias("time_period"),
                (F.col("last_id") > F.col("cart_id")).alias("clicked"))
    )
    totals = order_totals(prune_to_keys(orders, cart_sessions, [SESSION]))
    return (
        per_session.join(totals, SESSION, "left")
        .groupBy("time_period")
        .agg(F.count("*").alias("cart_sessions"), F.count_if("clicked").alias("clickthroughs"),
             F.coalesce(F.sum("orders"), F.lit(0)).alias("n_orders"),
             F.sum("items").alias("n_items"), F.sum("revenue").alias("revenue"))
        .select("time_period", "cart_sessions", "clickthroughs",
                ratio("clickthroughs", "cart_sessions").alias("cart_ctr"),
                ratio("n_items", "n_orders").alias("products_per_order"),
                ratio("revenue", "n_orders").alias("avg_order_value"),
                ratio("revenue", "cart_sessions").alias("rev_per_cart_session"))
    )


CROSS_SELL_IMPACT_SQL = """
WITH c AS (
  SELECT website_session_id, MIN(website_pageview_id) AS cid FROM website_pageviews
  WHERE pageview_url = '/cart' AND created_at BETWEEN TIMESTAMP '2013-08-25' AND TIMESTAMP '2013-10-25'
  GROUP BY 1
),
cp AS (
  SELECT DISTINCT c.website_session_id, c.cid,
         CASE WHEN p.created_at < TIMESTAMP '2013-09-25' THEN 'A. Pre_Cross_Sell'
              ELSE 'B. Post_Cross_Sell' END AS time_period
  FROM c JOIN website_pageviews p ON p.website_pageview_id = c.cid AND p.website_session_id = c.website_session_id
),
k AS (
  SELECT cp.website_session_id, cp.time_period,
         EXISTS (SELECT 1 FROM website_pageviews q WHERE q.website_session_id = cp.website_session_id
                 AND q.website_pageview_id > cp.cid) AS clicked
  FROM cp
),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd, items_purchased FROM web_orders)
SELECT k.time_period,
       COUNT(DISTINCT k.website_session_id) AS cart_sessions,
       COUNT(DISTINCT CASE WHEN k.clicked THEN k.website_session_id END) AS clickthroughs,
       COUNT(DISTINCT CASE WHEN k.clicked THEN k.website_session_id END)::DOUBLE
         / NULLIF(COUNT(DISTINCT k.website_session_id), 0) AS cart_ctr,
       SUM(o.items_purchased)::DOUBLE / NULLIF(COUNT(DISTINCT o.order_id), 0) AS products_per_order,
       SUM(o.price_usd)::DOUBLE / NULLIF(COUNT(DISTINCT o.order_id), 0) AS avg_order_value,
       SUM(o.price_usd)::DOUBLE / NULLIF(COUNT(DISTINCT k.website_session_id), 0) AS rev_per_cart_session
FROM k LEFT JOIN o ON o.website_session_id = k.website_session_id
GROUP BY k.time_period
"""


def portfolio_pre_post(sessions: DataFrame, orders: DataFrame, launch: str = "2013-12-12",
                       first: str = "2013-11-12", last: str = "2014-01-12",
                       labels: tuple[str, str] = ("A. Pre_Birthday_Launch", "B. Post_Birthday_Launch"),
                       ) -> DataFrame:
    """Conversion, order value, items per order and revenue per session around a launch."""
    so = session_orders(sessions.where(between_days("created_at", first, last)), orders)
    return (
        so.groupBy(period_label("created_at", launch, *labels).alias("time_period"))
        .agg(F.count("*").alias("sessions"), F.sum("orders").alias("n_orders"),
             F.sum("revenue").alias("revenue"), F.sum("items").alias("n_items"))
        .select("time_period",
                ratio("n_orders", "sessions").alias("conv_rate"),
                ratio("revenue", "n_orders").alias("avg_order_value"),
                ratio("n_items", "n_orders").alias("products_per_order"),
                ratio("revenue", "sessions").alias("rev_per_session"))
    )


PORTFOLIO_PRE_POST_SQL = """
WITH s AS (SELECT DISTINCT website_session_id, created_at FROM website_sessions
           WHERE created_at BETWEEN TIMESTAMP '2013-11-12' AND TIMESTAMP '2014-01-12'),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd, items_purchased FROM web_orders)
SELECT CASE WHEN s.created_at < TIMESTAMP '2013-12-12' THEN 'A. Pre_Birthday_Launch'
            ELSE 'B. Post_Birthday_Launch' END AS time_period,
       COUNT(DISTINCT o.order_id)::DOUBLE / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS conv_rate,
       SUM(o.price_usd)::DOUBLE / NULLIF(COUNT(DISTINCT o.order_id), 0) AS avg_order_value,
       SUM(o.items_purchased)::DOUBLE / NULLIF(COUNT(DISTINCT o.order_id), 0) AS products_per_order,
       SUM(o.price_usd)::DOUBLE / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS rev_per_session
FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY 1
"""


def product_refund_rates(items: DataFrame, refunds: DataFrame, products: Sequence[int] = (1, 2, 3, 4),
                         end: str = "2014-10-14") -> DataFrame:
    """Refund rate per product and month of sale; an item refunded twice counts once."""
    sold = items.where(before("created_at", end)).dropDuplicates(["order_item_id"])
    refunded = refunds.select("order_item_id").distinct().withColumn("refunded", F.lit(True))
    j = sold.join(refunded, "order_item_id", "left")
    prod, ref = F.col("product_id"), F.coalesce(F.col("refunded"), F.lit(False))
    aggs, cols = [], ["yr", "mo"]
    for p in products:
        aggs += [F.count_if(prod == p).alias(f"p{p}_orders"),
                 F.count_if((prod == p) & ref).alias(f"_r{p}")]
        cols += [f"p{p}_orders", ratio(f"_r{p}", f"p{p}_orders").alias(f"p{p}_refund_rt")]
    return j.groupBy(F.year("created_at").alias("yr"), F.month("created_at").alias("mo")).agg(*aggs).select(*cols)


PRODUCT_REFUND_RATES_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, created_at, product_id FROM order_items
           WHERE created_at < TIMESTAMP '2014-10-14'),
r AS (SELECT DISTINCT order_item_id FROM order_item_refunds),
j AS (SELECT i.*, r.order_item_id IS NOT NULL AS refunded FROM i LEFT JOIN r ON r.order_item_id = i.order_item_id)
SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mo,
  COUNT(CASE WHEN product_id = 1 THEN 1 END) AS p1_orders,
  COUNT(CASE WHEN product_id = 1 AND refunded THEN 1 END)::DOUBLE
    / NULLIF(COUNT(CASE WHEN product_id = 1 THEN 1 END), 0) AS p1_refund_rt,
  COUNT(CASE WHEN product_id = 2 THEN 1 END) AS p2_orders,
  COUNT(CASE WHEN product_id = 2 AND refunded THEN 1 END)::DOUBLE
    / NULLIF(COUNT(CASE WHEN product_id = 2 THEN 1 END), 0) AS p2_refund_rt,
  COUNT(CASE WHEN product_id = 3 THEN 1 END) AS p3_orders,
  COUNT(CASE WHEN product_id = 3 AND refunded THEN 1 END)::DOUBLE
    / NULLIF(COUNT(CASE WHEN product_id = 3 THEN 1 END), 0) AS p3_refund_rt,
  COUNT(CASE WHEN product_id = 4 THEN 1 END) AS p4_orders,
  COUNT(CASE WHEN product_id = 4 AND refunded THEN 1 END)::DOUBLE
    / NULLIF(COUNT(CASE WHEN product_id = 4 THEN 1 END), 0) AS p4_refund_rt
FROM j GROUP BY 1, 2
"""
