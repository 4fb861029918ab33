"""Traffic sources, paid-search conversion and weekly volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.dates import before, between_days, week_group
from storelens.functions.metrics import ratio
from storelens.operators.web import SESSION, distinct_sessions, session_orders, studied_traffic


def traffic_sources(sessions: DataFrame, end: str = "2012-04-12") -> DataFrame:
    """Sessions per (utm_source, utm_campaign, http_referer), largest first; NULL is a group."""
    keys = ["utm_source", "utm_campaign", "http_referer"]
    return (
        sessions.where(before("created_at", end))
        .groupBy(*keys)
        .agg(F.count_distinct(SESSION).alias("sessions"))
        .orderBy(F.desc("sessions"), *[F.asc_nulls_first(k) for k in keys])
    )


TRAFFIC_SOURCES_SQL = """
SELECT utm_source, utm_campaign, http_referer,
       COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-04-12'
GROUP BY utm_source, utm_campaign, http_referer
ORDER BY sessions DESC
"""


def session_conversion(sessions: DataFrame, orders: DataFrame, end: str = "2012-04-14",
                       where: Column | None = None) -> DataFrame:
    """Paid sessions before ``end``, their orders and the conversion rate (one row).

    Here and below, ``where`` studies other traffic than nonbrand paid search,
    for example ``paid_search("bsearch")``.
    """
    so = session_orders(sessions.where(studied_traffic(where) & before("created_at", end)), orders)
    return so.agg(
        F.count(SESSION).alias("sessions"),
        F.sum("orders").cast("bigint").alias("orders"),
    ).withColumn("session_to_order_conv_rate", ratio("orders", "sessions")) \
     .fillna(0, subset=["orders"])


_PAID_ORDERS_CTE = """
WITH s AS (
  SELECT DISTINCT website_session_id, created_at, device_type, utm_source, utm_campaign
  FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand' AND created_at < TIMESTAMP '{end}'
),
o AS (SELECT DISTINCT order_id, website_session_id FROM web_orders)
"""

SESSION_CONVERSION_SQL = _PAID_ORDERS_CTE.format(end="2012-04-14") + """
SELECT COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       COUNT(DISTINCT o.order_id)::DOUBLE / NULLIF(COUNT(DISTINCT s.website_session_id), 0)
         AS session_to_order_conv_rate
FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
"""


def weekly_sessions(sessions: DataFrame, end: str = "2012-05-10", where: Column | None = None) -> DataFrame:
    """Paid sessions per Sunday-first week split at New Year, labelled by the first date seen."""
    return (
        sessions.where(studied_traffic(where) & before("created_at", end))
        .groupBy(*week_group("created_at", split_year=True))
        .agg(F.min(F.to_date("created_at")).alias("week_start_date"),
             F.count_distinct(SESSION).alias("sessions"))
        .select("week_start_date", "sessions")
    )


WEEKLY_SESSIONS_SQL = """
SELECT MIN(CAST(created_at AS DATE)) AS week_start_date,
       COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions
WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand' AND created_at < TIMESTAMP '2012-05-10'
GROUP BY year(created_at), strftime(created_at, '%U')
"""


def conversion_by_device(sessions: DataFrame, orders: DataFrame, end: str = "2012-05-11",
                         where: Column | None = None) -> DataFrame:
    """Paid sessions, orders and conversion per device type before ``end``."""
    so = session_orders(sessions.where(studied_traffic(where) & before("created_at", end)), orders)
    return (
        so.groupBy("device_type")
        .agg(F.count(SESSION).alias("sessions"), F.sum("orders").cast("bigint").alias("orders"))
        .withColumn("conv_rate", ratio("orders", "sessions"))
    )


CONVERSION_BY_DEVICE_SQL = _PAID_ORDERS_CTE.format(end="2012-05-11") + """
SELECT s.device_type,
       COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       COUNT(DISTINCT o.order_id)::DOUBLE / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS conv_rate
FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY s.device_type
"""


def weekly_device_sessions(sessions: DataFrame, first: str = "2012-04-15",
                           last: str = "2012-06-09", where: Column | None = None) -> DataFrame:
    """Paid desktop and mobile sessions per week (split at New Year)."""
    s = distinct_sessions(sessions.where(studied_traffic(where) & between_days("created_at", first, last)))
    return (
        s.groupBy(*week_group("created_at", split_year=True))
        .agg(F.min(F.to_date("created_at")).alias("week_start_date"),
             F.count_if(F.col("device_type") == "desktop").alias("dtop_sessions"),
             F.count_if(F.col("device_type") == "mobile").alias("mob_sessions"))
        .select("week_start_date", "dtop_sessions", "mob_sessions")
    )


WEEKLY_DEVICE_SESSIONS_SQL = """
WITH s AS (
  SELECT DISTINCT website_session_id, created_at, device_type FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
    AND created_at BETWEEN TIMESTAMP '2012-04-15' AND TIMESTAMP '2012-06-09'
)
SELECT MIN(CAST(created_at AS DATE)) AS week_start_date,
       COUNT(DISTINCT CASE WHEN device_type = 'desktop' THEN website_session_id END) AS dtop_sessions,
       COUNT(DISTINCT CASE WHEN device_type = 'mobile' THEN website_session_id END) AS mob_sessions
FROM s
GROUP BY year(created_at), strftime(created_at, '%U')
"""
