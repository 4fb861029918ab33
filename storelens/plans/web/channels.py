"""Channel portfolio: paid sources, devices and free traffic over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.dates import before, between_days, week_group
from storelens.functions.metrics import ratio
from storelens.operators.web import distinct_sessions, session_orders


def weekly_channel_sessions(sessions: DataFrame, sources: Sequence[str] = ("gsearch", "bsearch"),
                            campaign: str = "nonbrand", first: str = "2012-08-22",
                            last: str = "2012-11-29") -> DataFrame:
    """Sessions of one campaign per Sunday-first week (not split at New Year), by source."""
    s = distinct_sessions(sessions.where((F.col("utm_campaign") == campaign)
                                         & between_days("created_at", first, last)))
    return (
        s.groupBy(*week_group("created_at"))
        .agg(F.min(F.to_date("created_at")).alias("week_start_date"),
             F.count("*").alias("total_sessions"),
             *[F.count_if(F.col("utm_source") == src).alias(f"{src}_sessions") for src in sources])
        .select("week_start_date", "total_sessions", *[f"{src}_sessions" for src in sources])
    )


_SUNDAY = "CAST(created_at AS DATE) - CAST(dayofweek(created_at) AS INTEGER)"

WEEKLY_CHANNEL_SESSIONS_SQL = f"""
SELECT MIN(CAST(created_at AS DATE)) AS week_start_date,
       COUNT(DISTINCT website_session_id) AS total_sessions,
       COUNT(DISTINCT CASE WHEN utm_source = 'gsearch' THEN website_session_id END) AS gsearch_sessions,
       COUNT(DISTINCT CASE WHEN utm_source = 'bsearch' THEN website_session_id END) AS bsearch_sessions
FROM website_sessions
WHERE utm_campaign = 'nonbrand' AND created_at BETWEEN TIMESTAMP '2012-08-22' AND TIMESTAMP '2012-11-29'
GROUP BY {_SUNDAY}
"""


def channel_mobile_share(sessions: DataFrame, sources: Sequence[str] = ("gsearch", "bsearch"),
                         campaign: str = "nonbrand", first: str = "2012-08-22",
                         last: str = "2012-11-29") -> DataFrame:
    """Mobile share of each source's sessions, as a fraction."""
    s = distinct_sessions(sessions.where((F.col("utm_campaign") == campaign)
                                         & F.col("utm_source").isin(list(sources))
                                         & between_days("created_at", first, last)))
    return (
        s.groupBy("utm_source")
        .agg(F.count("*").alias("total_sessions"),
             F.count_if(F.col("device_type") == "mobile").alias("mobile_sessions"))
        .withColumn("pct_mobile", ratio("mobile_sessions", "total_sessions"))
    )


CHANNEL_MOBILE_SHARE_SQL = """
SELECT utm_source,
       COUNT(DISTINCT website_session_id) AS total_sessions,
       COUNT(DISTINCT CASE WHEN device_type = 'mobile' THEN website_session_id END) AS mobile_sessions,
       COUNT(DISTINCT CASE WHEN device_type = 'mobile' THEN website_session_id END)::DOUBLE
         / NULLIF(COUNT(DISTINCT website_session_id), 0) AS pct_mobile
FROM website_sessions
WHERE utm_campaign = 'nonbrand' AND utm_source IN ('gsearch', 'bsearch')
  AND created_at BETWEEN TIMESTAMP '2012-08-22' AND TIMESTAMP '2012-11-29'
GROUP BY utm_source
"""


def channel_device_conversion(sessions: DataFrame, orders: DataFrame, campaign: str = "nonbrand",
                              first: str = "2012-08-22", last: str = "2012-09-18") -> DataFrame:
    """Conversion per (device, source) for one campaign."""
    so = session_orders(sessions.where((F.col("utm_campaign") == campaign)
                                       & between_days("created_at", first, last)), orders)
    return (
        so.groupBy("device_type", "utm_source")
        .agg(F.count("*").alias("sessions"), F.sum("orders").cast("bigint").alias("orders"))
        .withColumn("conv_rate", ratio("orders", "sessions"))
    )


CHANNEL_DEVICE_CONVERSION_SQL = """
WITH s AS (
  SELECT DISTINCT website_session_id, device_type, utm_source FROM website_sessions
  WHERE utm_campaign = 'nonbrand' AND created_at BETWEEN TIMESTAMP '2012-08-22' AND TIMESTAMP '2012-09-18'
),
o AS (SELECT DISTINCT order_id, website_session_id FROM web_orders)
SELECT s.device_type, s.utm_source,
       COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       COUNT(DISTINCT o.order_id)::DOUBLE / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS conv_rate
FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY s.device_type, s.utm_source
"""


def channel_device_trend(sessions: DataFrame, base: str = "gsearch", other: str = "bsearch",
                         first: str = "2012-11-04", last: str = "2012-12-22") -> DataFrame:
    """Weekly sessions of ``other`` relative to ``base``, for desktop and mobile."""
    s = distinct_sessions(sessions.where(between_days("created_at", first, last)))
    src, dev = F.col("utm_source"), F.col("device_type")
    return (
        s.groupBy(*week_group("created_at"))
        .agg(F.min(F.to_date("created_at")).alias("week_start_date"),
             F.count_if((src == base) & (dev == "desktop")).alias("g_dtop_sessions"),
             F.count_if((src == other) & (dev == "desktop")).alias("b_dtop_sessions"),
             F.count_if((src == base) & (dev == "mobile")).alias("g_mob_sessions"),
             F.count_if((src == other) & (dev == "mobile")).alias("b_mob_sessions"))
        .select("week_start_date", "g_dtop_sessions", "b_dtop_sessions",
                ratio("b_dtop_sessions", "g_dtop_sessions").alias("b_pct_of_g_dtop"),
                "g_mob_sessions", "b_mob_sessions",
                ratio("b_mob_sessions", "g_mob_sessions").alias("b_pct_of_g_mob"))
    )


CHANNEL_DEVICE_TREND_SQL = f"""
WITH s AS (
  SELECT DISTINCT website_session_id, created_at, utm_source, device_type FROM website_sessions
  WHERE created_at BETWEEN TIMESTAMP '2012-11-04' AND TIMESTAMP '2012-12-22'
),
c AS (
  SELECT {_SUNDAY} AS wk, MIN(CAST(created_at AS DATE)) AS week_start_date,
    COUNT(CASE WHEN utm_source = 'gsearch' AND device_type = 'desktop' THEN 1 END) AS g_dtop_sessions,
    COUNT(CASE WHEN utm_source = 'bsearch' AND device_type = 'desktop' THEN 1 END) AS b_dtop_sessions,
    COUNT(CASE WHEN utm_source = 'gsearch' AND device_type = 'mobile' THEN 1 END) AS g_mob_sessions,
    COUNT(CASE WHEN utm_source = 'bsearch' AND device_type = 'mobile' THEN 1 END) AS b_mob_sessions
  FROM s GROUP BY 1
)
SELECT week_start_date, g_dtop_sessions, b_dtop_sessions,
       b_dtop_sessions::DOUBLE / NULLIF(g_dtop_sessions, 0) AS b_pct_of_g_dtop,
       g_mob_sessions, b_mob_sessions,
       b_mob_sessions::DOUBLE / NULLIF(g_mob_sessions, 0) AS b_pct_of_g_mob
FROM c
"""


def free_traffic_trend(sessions: DataFrame, end: str = "2012-12-23") -> DataFrame:
    """Monthly brand, direct and organic sessions, each relative to paid nonbrand.

    Direct means no source and no referrer; organic means no source but a
    referrer.
    """
    s = distinct_sessions(sessions.where(before("created_at", end)))
    camp, src, ref = F.col("utm_campaign"), F.col("utm_source"), F.col("http_referer")
    return (
        s.groupBy(F.year("created_at").alias("yr"), F.month("created_at").alias("mo"))
        .agg(F.count_if(camp == "nonbrand").alias("nonbrand_sessions"),
             F.count_if(camp == "brand").alias("brand_sessions"),
             F.count_if(src.isNull() & ref.isNull()).alias("direct_type_in"),
             F.count_if(src.isNull() & ref.isNotNull()).alias("organic"))
        .select("yr", "mo", "nonbrand_sessions", "brand_sessions",
                ratio("brand_sessions", "nonbrand_sessions").alias("brand_pct_of_nonbrand"),
                "direct_type_in", ratio("direct_type_in", "nonbrand_sessions").alias("direct_pct_of_nonbrand"),
                "organic", ratio("organic", "nonbrand_sessions").alias("organic_pct_of_nonbrand"))
    )


FREE_TRAFFIC_TREND_SQL = """
WITH s AS (
  SELECT DISTINCT website_session_id, created_at, utm_source, utm_campaign, http_referer
  FROM website_sessions WHERE created_at < TIMESTAMP '2012-12-23'
),
c AS (
  SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mo,
    COUNT(CASE WHEN utm_campaign = 'nonbrand' THEN 1 END) AS nonbrand_sessions,
    COUNT(CASE WHEN utm_campaign = 'brand' THEN 1 END) AS brand_sessions,
    COUNT(CASE WHEN utm_source IS NULL AND http_referer IS NULL THEN 1 END) AS direct_type_in,
    COUNT(CASE WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN 1 END) AS organic
  FROM s GROUP BY 1, 2
)
SELECT yr, mo, nonbrand_sessions, brand_sessions,
       brand_sessions::DOUBLE / NULLIF(nonbrand_sessions, 0) AS brand_pct_of_nonbrand,
       direct_type_in, direct_type_in::DOUBLE / NULLIF(nonbrand_sessions, 0) AS direct_pct_of_nonbrand,
       organic, organic::DOUBLE / NULLIF(nonbrand_sessions, 0) AS organic_pct_of_nonbrand
FROM c
"""
