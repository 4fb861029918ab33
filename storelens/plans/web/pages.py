"""Site performance: top pages, landing pages, bounces, page tests and funnels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.dates import before, between_days, strictly_between_days, week_sunday
from storelens.functions.metrics import ratio
from storelens.operators.joins import computed_once, prune_to_keys
from storelens.operators.web import (
    PAGEVIEW, SESSION, URL, first_view_id, order_totals, session_landing, step_flags, studied_traffic,
)


def top_pages(pageviews: DataFrame, end: str = "2012-06-09") -> DataFrame:
    """Pageviews (not sessions) per URL before ``end``, most viewed first."""
    return (
        pageviews.where(before("created_at", end))
        .groupBy(URL)
        .agg(F.count_distinct(PAGEVIEW).alias("pageviews"))
        .orderBy(F.desc("pageviews"), F.asc_nulls_first(URL))
    )


TOP_PAGES_SQL = """
SELECT pageview_url, COUNT(DISTINCT website_pageview_id) AS pageviews
FROM website_pageviews WHERE created_at < TIMESTAMP '2012-06-09'
GROUP BY pageview_url ORDER BY pageviews DESC
"""


def entry_pages(pageviews: DataFrame, end: str = "2012-06-12") -> DataFrame:
    """Sessions per landing page, the landing being the lowest view id before ``end``."""
    landing = session_landing(pageviews.where(before("created_at", end)))
    return landing.groupBy("landing_page").agg(F.count("*").alias("sessions_hitting_landing_page"))


ENTRY_PAGES_SQL = """
WITH e AS (
  SELECT DISTINCT website_pageview_id, website_session_id, pageview_url
  FROM website_pageviews WHERE created_at < TIMESTAMP '2012-06-12'
),
f AS (SELECT website_session_id, MIN(website_pageview_id) AS fid FROM e GROUP BY website_session_id)
SELECT e.pageview_url AS landing_page, COUNT(DISTINCT f.website_session_id) AS sessions_hitting_landing_page
FROM f JOIN e ON e.website_pageview_id = f.fid AND e.website_session_id = f.website_session_id
GROUP BY e.pageview_url
"""


def bounce_rate(pageviews: DataFrame, page: str = "/home", end: str = "2012-06-14") -> DataFrame:
    """Share of sessions landing on ``page`` before ``end`` that saw exactly one page.

    The landing uses views before ``end``; the page count uses all the
    session's views, later ones included. Pageviews are first pruned to
    sessions with a view before ``end`` when that set is small enough to
    broadcast.
    """
    early = pageviews.where(before("created_at", end)).select(SESSION)
    landing = session_landing(prune_to_keys(pageviews, early, [SESSION]), eligible=before("created_at", end))
    return (
        landing.where(F.col("landing_page") == page)
        .agg(F.count("*").alias("sessions"), F.count_if("bounced").alias("bounced_sessions"))
        .withColumn("bounce_rate", ratio("bounced_sessions", "sessions"))
    )


_PAGE_COUNTS_CTE = """
n AS (
  SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS pages
  FROM website_pageviews GROUP BY website_session_id
)"""

BOUNCE_RATE_SQL = """
WITH e AS (
  SELECT DISTINCT website_pageview_id, website_session_id, pageview_url
  FROM website_pageviews WHERE created_at < TIMESTAMP '2012-06-14'
),
f AS (SELECT website_session_id, MIN(website_pageview_id) AS fid FROM e GROUP BY website_session_id),
l AS (
  SELECT f.website_session_id, e.pageview_url AS landing_page
  FROM f JOIN e ON e.website_pageview_id = f.fid AND e.website_session_id = f.website_session_id
),""" + _PAGE_COUNTS_CTE + """
SELECT COUNT(DISTINCT l.website_session_id) AS sessions,
       COUNT(DISTINCT CASE WHEN n.pages = 1 THEN l.website_session_id END) AS bounced_sessions,
       COUNT(DISTINCT CASE WHEN n.pages = 1 THEN l.website_session_id END)::DOUBLE
         / NULLIF(COUNT(DISTINCT l.website_session_id), 0) AS bounce_rate
FROM l JOIN n ON n.website_session_id = l.website_session_id
WHERE l.landing_page = '/home'
"""


def page_first_seen(pageviews: DataFrame, urls: Sequence[str] = ("/lander-1", "/billing-2")) -> DataFrame:
    """Earliest time and earliest pageview id of each URL (NULL if it never appears).

    The two minima are independent: they may come from different rows when
    time order and id order disagree.
    """
    spark = pageviews.sparkSession
    wanted = spark.createDataFrame([(u,) for u in urls], "pageview_url string")
    stats = (
        pageviews.where(F.col(URL).isin(list(urls)))
        .groupBy(URL)
        .agg(F.min("created_at").alias("first_created_at"), F.min(PAGEVIEW).alias("first_pv"))
    )
    # ``stats`` has at most one row per requested URL, so broadcasting it is safe.
    return wanted.join(F.broadcast(stats), URL, "left")


PAGE_FIRST_SEEN_SQL = """
WITH u(pageview_url) AS (VALUES ('/lander-1'), ('/billing-2'))
SELECT u.pageview_url, MIN(p.created_at) AS first_created_at, MIN(p.website_pageview_id) AS first_pv
FROM u LEFT JOIN website_pageviews p ON p.pageview_url = u.pageview_url
GROUP BY u.pageview_url
"""


def landing_test_sessions(sessions: DataFrame, pageviews: DataFrame, control: str = "/home",
                          variant: str = "/lander-1", end: str = "2012-07-28",
                          where: Column | None = None) -> DataFrame:
    """``landing_page`` and whether it ``bounced``, for each paid session, or each of ``where``, of a landing page test.

    The test starts after the variant's first view: eligible views have a
    higher id than it (the first view itself is out) and precede ``end``.
    """
    eligible = (F.col(PAGEVIEW) > first_view_id(pageviews, variant)) & before("created_at", end)
    # Sessions of the test's time are few, however long the shop's history is.
    tested = pageviews.where(eligible).select(SESSION).distinct()
    paid = computed_once(
        sessions.where(studied_traffic(where)).select(SESSION).join(tested, SESSION, "left_semi").distinct())
    views = prune_to_keys(pageviews, paid, [SESSION]).withColumn("eligible", eligible)
    landing = session_landing(views, eligible=F.col("eligible")).join(paid, SESSION, "left_semi")
    return landing.where(F.col("landing_page").isin(control, variant)).select("landing_page", "bounced")


def landing_page_test(sessions: DataFrame, pageviews: DataFrame, control: str = "/home",
                      variant: str = "/lander-1", end: str = "2012-07-28",
                      where: Column | None = None) -> DataFrame:
    """Bounce rates of two landing pages for paid sessions, or those of ``where``, during the test.

    See :func:`landing_test_sessions` for the test's scope.
    """
    return (
        landing_test_sessions(sessions, pageviews, control, variant, end, where)
        .groupBy("landing_page")
        .agg(F.count("*").alias("total_sessions"), F.count_if("bounced").alias("bounce_sessions"))
        .withColumn("bounce_rate", ratio("bounce_sessions", "total_sessions"))
    )


LANDING_PAGE_TEST_SQL = """
WITH fp AS (SELECT MIN(website_pageview_id) AS first_pv FROM website_pageviews WHERE pageview_url = '/lander-1'),
paid AS (
  SELECT DISTINCT website_session_id FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
),
e AS (
  SELECT DISTINCT p.website_pageview_id, p.website_session_id, p.pageview_url
  FROM website_pageviews p
  JOIN paid ON paid.website_session_id = p.website_session_id
  WHERE p.website_pageview_id > (SELECT first_pv FROM fp) AND p.created_at < TIMESTAMP '2012-07-28'
),
f AS (SELECT website_session_id, MIN(website_pageview_id) AS fid FROM e GROUP BY website_session_id),
l AS (
  SELECT f.website_session_id, e.pageview_url AS landing_page
  FROM f JOIN e ON e.website_pageview_id = f.fid AND e.website_session_id = f.website_session_id
),""" + _PAGE_COUNTS_CTE + """
SELECT l.landing_page,
       COUNT(DISTINCT l.website_session_id) AS total_sessions,
       COUNT(DISTINCT CASE WHEN n.pages = 1 THEN l.website_session_id END) AS bounce_sessions,
       COUNT(DISTINCT CASE WHEN n.pages = 1 THEN l.website_session_id END)::DOUBLE
         / NULLIF(COUNT(DISTINCT l.website_session_id), 0) AS bounce_rate
FROM l JOIN n ON n.website_session_id = l.website_session_id
WHERE l.landing_page IN ('/home', '/lander-1')
GROUP BY l.landing_page
"""


def landing_page_trend(sessions: DataFrame, pageviews: DataFrame,
                       pages: Sequence[str] = ("/home", "/lander-1"),
                       after_day: str = "2012-06-01", before_day: str = "2012-08-31",
                       where: Column | None = None) -> DataFrame:
    """Weekly bounce rate and landing split of paid sessions, or those of ``where``.

    The landing is the first view among ``pages``. A session counts in every
    Sunday-first week in which it has a view, labelled by the earliest view
    date of the week. Pageviews are pruned to the in-scope sessions by
    broadcast when their counted number allows; either way the per-session
    results, one row per session, are then restricted to those sessions, so
    raw pageviews are never shuffled for the restriction.
    """
    scoped = (sessions.where(studied_traffic(where) & strictly_between_days("created_at", after_day, before_day))
              .select(SESSION).distinct())
    views = prune_to_keys(pageviews, scoped, [SESSION])
    landing = (session_landing(views, eligible=F.col(URL).isin(list(pages)))
               .join(scoped, SESSION, "left_semi"))
    weeks = views.groupBy(SESSION, week_sunday("created_at").alias("week")).agg(
        F.min(F.to_date("created_at")).alias("first_date"))
    home, lander = pages[0], pages[1]
    return (
        weeks.join(landing, SESSION)
        .groupBy("week")
        .agg(
            F.min("first_date").alias("week_start_date"),
            ratio(F.count_if("bounced"), F.count("*")).alias("bounce_rate"),
            F.count_if(F.col("landing_page") == home).alias("home_sessions"),
            F.count_if(F.col("landing_page") == lander).alias("lander_sessions"),
        )
        .select("week_start_date", "bounce_rate", "home_sessions", "lander_sessions")
    )


LANDING_PAGE_TREND_SQL = """
WITH s AS (
  SELECT DISTINCT website_session_id FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
    AND created_at > TIMESTAMP '2012-06-01' AND created_at < TIMESTAMP '2012-08-31'
),
v AS (
  SELECT DISTINCT p.website_pageview_id, p.website_session_id, p.pageview_url, p.created_at
  FROM website_pageviews p JOIN s ON s.website_session_id = p.website_session_id
),
f AS (
  SELECT website_session_id, MIN(website_pageview_id) AS fid FROM v
  WHERE pageview_url IN ('/home', '/lander-1') GROUP BY website_session_id
),
l AS (
  SELECT f.website_session_id, v.pageview_url AS landing_page
  FROM f JOIN v ON v.website_pageview_id = f.fid AND v.website_session_id = f.website_session_id
),
n AS (SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS pages FROM v GROUP BY website_session_id),
w AS (
  SELECT website_session_id,
         CAST(created_at AS DATE) - CAST(dayofweek(created_at) AS INTEGER) AS wk,
         MIN(CAST(created_at AS DATE)) AS first_date
  FROM v GROUP BY 1, 2
)
SELECT MIN(w.first_date) AS week_start_date,
       COUNT(DISTINCT CASE WHEN n.pages = 1 THEN w.website_session_id END)::DOUBLE
         / NULLIF(COUNT(DISTINCT w.website_session_id), 0) AS bounce_rate,
       COUNT(DISTINCT CASE WHEN l.landing_page = '/home' THEN w.website_session_id END) AS home_sessions,
       COUNT(DISTINCT CASE WHEN l.landing_page = '/lander-1' THEN w.website_session_id END) AS lander_sessions
FROM w JOIN l ON l.website_session_id = w.website_session_id
JOIN n ON n.website_session_id = w.website_session_id
GROUP BY w.wk
"""

FUNNEL_STEPS = {
    "n1": "/lander-1",
    "n2": "/products",
    "n3": "/the-woolly-walrus",
    "n4": "/cart",
    "n5": "/shipping",
    "n6": "/billing",
    "n7": "/thank-you-for-your-order",
}
FUNNEL_RATES = ["lander_click_rt", "products_click_rt", "product_page_click_rt",
                "cart_click_rt", "shipping_click_rt", "billing_click_rt"]


def conversion_funnel(sessions: DataFrame, pageviews: DataFrame, first: str = "2012-08-05",
                      last: str = "2012-09-05", steps: dict[str, str] | None = None,
                      rate_names: Sequence[str] = FUNNEL_RATES, where: Column | None = None) -> DataFrame:
    """Click-through rate of each step over the one before it, for paid sessions or those of ``where`` (one row).

    A step's sessions are those with any view of its URL in the date scope;
    the order of the views and earlier steps are not required, so rates above
    1 are possible.
    """
    steps = steps or FUNNEL_STEPS
    scoped = sessions.where(studied_traffic(where) & between_days("created_at", first, last)).select(SESSION).distinct()
    views = prune_to_keys(pageviews.where(between_days("created_at", first, last)), scoped, [SESSION])
    flags = step_flags(views, steps).join(scoped, SESSION, "left_semi")
    names = list(steps)
    totals = flags.agg(*[F.sum(n).alias(n) for n in names])
    return totals.select(*[ratio(names[i + 1], names[i]).alias(rate_names[i])
                           for i in range(len(names) - 1)])


CONVERSION_FUNNEL_SQL = """
WITH s AS (
  SELECT DISTINCT website_session_id FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
    AND created_at BETWEEN TIMESTAMP '2012-08-05' AND TIMESTAMP '2012-09-05'
),
f AS (
  SELECT s.website_session_id,
    MAX(CASE WHEN p.pageview_url = '/lander-1' THEN 1 ELSE 0 END) AS f1,
    MAX(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END) AS f2,
    MAX(CASE WHEN p.pageview_url = '/the-woolly-walrus' THEN 1 ELSE 0 END) AS f3,
    MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS f4,
    MAX(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS f5,
    MAX(CASE WHEN p.pageview_url = '/billing' THEN 1 ELSE 0 END) AS f6,
    MAX(CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS f7
  FROM s LEFT JOIN website_pageviews p
    ON p.website_session_id = s.website_session_id
   AND p.created_at BETWEEN TIMESTAMP '2012-08-05' AND TIMESTAMP '2012-09-05'
  GROUP BY s.website_session_id
)
SELECT SUM(f2)::DOUBLE / NULLIF(SUM(f1), 0) AS lander_click_rt,
       SUM(f3)::DOUBLE / NULLIF(SUM(f2), 0) AS products_click_rt,
       SUM(f4)::DOUBLE / NULLIF(SUM(f3), 0) AS product_page_click_rt,
       SUM(f5)::DOUBLE / NULLIF(SUM(f4), 0) AS cart_click_rt,
       SUM(f6)::DOUBLE / NULLIF(SUM(f5), 0) AS shipping_click_rt,
       SUM(f7)::DOUBLE / NULLIF(SUM(f6), 0) AS billing_click_rt
FROM f
"""


def billing_test_sessions(pageviews: DataFrame, orders: DataFrame, control: str = "/billing",
                          variant: str = "/billing-2", end: str = "2012-11-10") -> DataFrame:
    """``billing_version_seen`` and the number of ``orders`` (NULL without any) of each session of a billing page test.

    The test runs from the variant's first view (inclusive) to ``end``. A
    session that saw both pages has a row for each.
    """
    start_id = first_view_id(pageviews, variant)
    seen = computed_once(
        pageviews.where((F.col(PAGEVIEW) >= start_id) & before("created_at", end)
                        & F.col(URL).isin(control, variant))
        .select(F.col(URL).alias("billing_version_seen"), SESSION)
        .distinct()
    )
    per_session = order_totals(prune_to_keys(orders, seen, [SESSION])).select(SESSION, "orders")
    return seen.join(per_session, SESSION, "left").select("billing_version_seen", "orders")


def billing_page_test(pageviews: DataFrame, orders: DataFrame, control: str = "/billing",
                      variant: str = "/billing-2", end: str = "2012-11-10") -> DataFrame:
    """Order rate per billing page seen, from the variant's first view (inclusive) to ``end``.

    A session that saw both pages counts under both.
    """
    return (
        billing_test_sessions(pageviews, orders, control, variant, end)
        .groupBy("billing_version_seen")
        .agg(F.count("*").alias("sessions"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"))
        .withColumn("billing_to_order_rate", ratio("orders", "sessions"))
    )


BILLING_PAGE_TEST_SQL = """
WITH fp AS (SELECT MIN(website_pageview_id) AS first_pv FROM website_pageviews WHERE pageview_url = '/billing-2'),
v AS (
  SELECT DISTINCT p.pageview_url AS billing_version_seen, p.website_session_id
  FROM website_pageviews p
  WHERE p.website_pageview_id >= (SELECT first_pv FROM fp)
    AND p.created_at < TIMESTAMP '2012-11-10'
    AND p.pageview_url IN ('/billing', '/billing-2')
),
o AS (SELECT DISTINCT order_id, website_session_id FROM web_orders)
SELECT v.billing_version_seen,
       COUNT(DISTINCT v.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       COUNT(DISTINCT o.order_id)::DOUBLE / NULLIF(COUNT(DISTINCT v.website_session_id), 0)
         AS billing_to_order_rate
FROM v LEFT JOIN o ON o.website_session_id = v.website_session_id
GROUP BY v.billing_version_seen
"""


Z_95 = 1.96  # standard errors on each side of a 95% confidence interval


def difference_interval(outcomes: DataFrame, page: str, outcome: Column, control: str, variant: str) -> DataFrame:
    """How a variant's mean outcome per session differs from the control's, with a 95% confidence interval (one row).

    Sessions are independent, so the variances of both means add up.
    """
    aggs = []
    for name, url in (("control", control), ("variant", variant)):
        value = F.when(F.col(page) == url, outcome.cast("double"))
        aggs += [F.count(value).alias(f"{name}_sessions"), F.avg(value).alias(f"{name}_rate"),
                 (F.var_pop(value) / F.nullif(F.count(value), F.lit(0))).alias(f"{name}_error")]
    margin = Z_95 * F.sqrt(F.col("control_error") + F.col("variant_error"))
    return (outcomes.agg(*aggs).withColumn("difference", F.col("variant_rate") - F.col("control_rate"))
            .select("control_sessions", "variant_sessions", "control_rate", "variant_rate", "difference",
                    (F.col("difference") - margin).alias("difference_low"),
                    (F.col("difference") + margin).alias("difference_high")))


def page_test_intervals(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Whether the landing test's bounces and the billing test's orders differ by more than chance; one row for each."""
    landing = difference_interval(landing_test_sessions(sessions, pageviews), "landing_page", F.col("bounced"),
                                  "/home", "/lander-1")
    billing = difference_interval(billing_test_sessions(pageviews, orders), "billing_version_seen",
                                  F.coalesce("orders", F.lit(0)), "/billing", "/billing-2")
    return landing.select(F.lit("landing").alias("test"), "*").union(billing.select(F.lit("billing"), "*"))


_INTERVAL_SQL = """
SELECT '{test}' AS test, nc, nv, rc, rv, rv - rc AS difference,
       rv - rc - 1.96 * SQRT(vc / nc + vv / nv) AS difference_low,
       rv - rc + 1.96 * SQRT(vc / nc + vv / nv) AS difference_high
FROM (SELECT COUNT(*) FILTER (page = '{control}') AS nc, COUNT(*) FILTER (page = '{variant}') AS nv,
             AVG(x) FILTER (page = '{control}') AS rc, AVG(x) FILTER (page = '{variant}') AS rv,
             VAR_POP(x) FILTER (page = '{control}') AS vc, VAR_POP(x) FILTER (page = '{variant}') AS vv
      FROM {outcomes})
"""

PAGE_TEST_INTERVALS_SQL = (
    "WITH a AS (" + LANDING_PAGE_TEST_SQL[:LANDING_PAGE_TEST_SQL.rindex("SELECT l.landing_page")] + """
  SELECT l.landing_page AS page, CAST(n.pages = 1 AS DOUBLE) AS x
  FROM l JOIN n ON n.website_session_id = l.website_session_id
), b AS (""" + BILLING_PAGE_TEST_SQL[:BILLING_PAGE_TEST_SQL.rindex("SELECT v.billing_version_seen")] + """
  SELECT v.billing_version_seen AS page, CAST(COUNT(o.order_id) AS DOUBLE) AS x
  FROM v LEFT JOIN o ON o.website_session_id = v.website_session_id
  GROUP BY v.billing_version_seen, v.website_session_id
)""" + _INTERVAL_SQL.format(test="landing", control="/home", variant="/lander-1", outcomes="a")
    + "UNION ALL" + _INTERVAL_SQL.format(test="billing", control="/billing", variant="/billing-2", outcomes="b"))
