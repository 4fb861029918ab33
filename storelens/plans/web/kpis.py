"""Whole-history reports: daily KPIs, weekly landing bounce, session length.

These run over the complete tables rather than a study window, so they are the
shop's recurring reports.

Scale notes: every session-level fact is one aggregate keyed by the session
id. The crawler session, which holds a large share of all pageviews, is
collapsed by map-side partial aggregation, and distinct pageview counts are
planned as a two-level aggregate keyed first by (session, pageview id), so no
single task receives the hot session's raw rows. Session, pageview and order
facts are all hash-partitioned by the session id, so their joins reuse one
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.dates import week_sunday
from storelens.functions.metrics import ratio
from storelens.operators.web import PAGEVIEW, SESSION, URL, distinct_sessions, order_totals, session_landing


def session_views(pageviews: DataFrame) -> DataFrame:
    """Per session: distinct pageviews, landing URL and time, and the bounce flag.

    The landing view is the lowest pageview id (id order, not time order). A
    session bounced when it has exactly one distinct pageview id, so repeated
    copies of one view do not hide a bounce.
    """
    return (
        pageviews.groupBy(SESSION)
        .agg(
            F.count_distinct(PAGEVIEW).alias("pages"),
            F.min_by(URL, PAGEVIEW).alias("landing_page"),
            F.min_by("created_at", PAGEVIEW).alias("landing_at"),
        )
        .withColumn("bounced", F.col("pages") == 1)
    )


def session_orders_table(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """One enriched row per distinct session: its orders, revenue and items.

    ``orders`` is 0 for a session without orders; ``revenue`` and ``items`` are
    NULL then. Orders whose session is absent drop out.
    """
    base = distinct_sessions(sessions).select(
        SESSION, "created_at", "utm_source", "utm_campaign", "device_type", "is_repeat_session")
    return (
        base.join(order_totals(orders), SESSION, "left")
        .select(
            SESSION, "created_at", "utm_source", "utm_campaign", "device_type", "is_repeat_session",
            F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.col("revenue").cast("decimal(22,2)").alias("revenue"),
            F.col("items").cast("bigint").alias("items"),
        )
    )


def daily_web_kpis(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (visit date, device): sessions, bounces, orders, conversion and revenue.

    Ratios are unrounded doubles, NULL when the denominator is 0. A session
    without pageviews is not a bounce.
    """
    views = pageviews.groupBy(SESSION).agg(
        (F.min(PAGEVIEW) == F.max(PAGEVIEW)).alias("bounced"))
    base = distinct_sessions(sessions).select(SESSION, "created_at", "device_type")
    joined = base.join(views, SESSION, "left").join(order_totals(orders), SESSION, "left")
    return (
        joined.groupBy(F.to_date("created_at").alias("visit_date"), "device_type")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("bounced")).alias("bounced"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        )
        .select(
            "visit_date", "device_type", "sessions", "bounced",
            ratio("bounced", "sessions").alias("bounce_rate"),
            "orders",
            ratio("orders", "sessions").alias("conv_rate"),
            "revenue",
            ratio("revenue", "sessions").alias("rev_per_session"),
        )
    )


def weekly_landing_bounce(pageviews: DataFrame) -> DataFrame:
    """Per (Sunday-first week of the landing view, landing page): sessions and bounces."""
    return (
        session_landing(pageviews)
        .groupBy(week_sunday("landing_at").alias("week_start"), "landing_page")
        .agg(F.count("*").alias("sessions"), F.count_if("bounced").alias("bounced"))
        .withColumn("bounce_rate", ratio("bounced", "sessions"))
    )


def pages_per_session_histogram(pageviews: DataFrame) -> DataFrame:
    """Number of sessions per count of distinct pageviews."""
    per_session = pageviews.groupBy(SESSION).agg(F.count_distinct(PAGEVIEW).alias("pages"))
    return per_session.groupBy("pages").agg(F.count("*").alias("sessions"))


def approx_daily_visitors(sessions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct non-NULL visitors per (visit date, device).

    A HyperLogLog sketch per group (``lg_config_k`` = 14 gives about 0.8%
    relative standard error in 16 KiB per group). Small groups stay in the
    sketch's exact list mode, so counts under a few hundred are exact. The
    sketches merge map-side, so a hot day or device is never gathered in one
    task, and they could be stored and re-merged for weekly or monthly rolls.
    """
    return (
        sessions.groupBy(F.to_date("created_at").alias("visit_date"), "device_type")
        .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("_sketch"))
        .select("visit_date", "device_type",
                F.hll_sketch_estimate("_sketch").cast("bigint").alias("visitors"))
    )


def daily_visitor_sketches(sessions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per (visit date, device): a HyperLogLog sketch of the non-NULL visitor ids.

    The sketches are small (at most 16 KiB each at ``lg_config_k`` = 14) and
    mergeable, so they can be stored once and rolled up to any longer period.
    """
    return (sessions.groupBy(F.to_date("created_at").alias("visit_date"), "device_type")
            .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("visitor_sketch")))


def weekly_visitors(daily_sketches: DataFrame) -> DataFrame:
    """Approximate distinct visitors per (Sunday-first week, device), merging daily sketches.

    A visitor seen on several days of the week counts once: the union of the
    daily sketches is estimated, not the sum of daily counts.
    """
    return (daily_sketches.groupBy(week_sunday("visit_date").alias("week_start"), "device_type")
            .agg(F.hll_union_agg("visitor_sketch").alias("_sketch"))
            .select("week_start", "device_type",
                    F.hll_sketch_estimate("_sketch").cast("bigint").alias("visitors")))


def approx_session_length_quantiles(pageviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (landing page, month of landing): sessions and approximate p50 / p90 pages.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with
    rank error at most group size / ``accuracy``.
    """
    per_session = session_views(pageviews)
    return (
        per_session.groupBy("landing_page", F.trunc("landing_at", "month").alias("month"))
        .agg(
            F.count("*").alias("sessions"),
            F.percentile_approx("pages", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("landing_page", "month", "sessions",
                F.col("_q")[0].cast("bigint").alias("p50_pages"),
                F.col("_q")[1].cast("bigint").alias("p90_pages"))
    )


_SESSION_PAGES_CTE = """
WITH pv AS (SELECT DISTINCT website_pageview_id, created_at, website_session_id, pageview_url
            FROM website_pageviews),
firsts AS (SELECT website_session_id, MIN(website_pageview_id) AS first_id, COUNT(*) AS pages
           FROM pv GROUP BY website_session_id),
sv AS (
  SELECT f.website_session_id, f.pages, pv.pageview_url AS landing_page, pv.created_at AS landing_at
  FROM firsts f JOIN pv ON pv.website_pageview_id = f.first_id
)
"""

WEEKLY_LANDING_BOUNCE_SQL = _SESSION_PAGES_CTE + """
SELECT CAST(landing_at AS DATE) - CAST(dayofweek(landing_at) AS INTEGER) AS week_start,
       landing_page, COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE pages = 1) AS bounced,
       (COUNT(*) FILTER (WHERE pages = 1))::DOUBLE / COUNT(*) AS bounce_rate
FROM sv GROUP BY 1, 2
"""

PAGES_PER_SESSION_HISTOGRAM_SQL = _SESSION_PAGES_CTE + """
SELECT pages, COUNT(*) AS sessions FROM sv GROUP BY pages
"""

DAILY_WEB_KPIS_SQL = """
WITH s AS (SELECT DISTINCT website_session_id, created_at, device_type FROM website_sessions),
pv AS (SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS pages
       FROM website_pageviews GROUP BY 1),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM web_orders),
per AS (
  SELECT s.website_session_id, CAST(s.created_at AS DATE) AS visit_date, s.device_type,
         pv.pages,
         (SELECT COUNT(*) FROM o WHERE o.website_session_id = s.website_session_id) AS orders,
         (SELECT SUM(price_usd) FROM o WHERE o.website_session_id = s.website_session_id) AS revenue
  FROM s LEFT JOIN pv ON pv.website_session_id = s.website_session_id
)
SELECT visit_date, device_type, COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE pages = 1) AS bounced,
       (COUNT(*) FILTER (WHERE pages = 1))::DOUBLE / COUNT(*) AS bounce_rate,
       SUM(orders) AS orders,
       SUM(orders)::DOUBLE / COUNT(*) AS conv_rate,
       SUM(revenue) AS revenue,
       SUM(revenue)::DOUBLE / COUNT(*) AS rev_per_session
FROM per GROUP BY 1, 2
"""

SESSION_ORDERS_TABLE_SQL = """
WITH s AS (SELECT DISTINCT website_session_id, created_at, utm_source, utm_campaign,
                  device_type, is_repeat_session FROM website_sessions),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd, items_purchased FROM web_orders)
SELECT s.website_session_id, s.created_at, s.utm_source, s.utm_campaign, s.device_type,
       s.is_repeat_session, COUNT(o.order_id) AS orders,
       SUM(o.price_usd) AS revenue, SUM(o.items_purchased) AS items
FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY ALL
"""
