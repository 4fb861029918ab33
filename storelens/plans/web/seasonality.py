"""Seasonality: sessions and orders by month, week, hour and weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.dates import before, between_days, week_group, weekday_monday0
from storelens.operators.web import SESSION, session_orders

WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def monthly_seasonality(sessions: DataFrame, orders: DataFrame, end: str = "2013-01-01") -> DataFrame:
    """Sessions and orders per calendar month; orders are dated by their session."""
    so = session_orders(sessions.where(before("created_at", end)), orders)
    return so.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month")).agg(
        F.count("*").alias("sessions"), F.sum("orders").cast("bigint").alias("orders"))


MONTHLY_SEASONALITY_SQL = """
WITH s AS (SELECT DISTINCT website_session_id, created_at FROM website_sessions
           WHERE created_at < TIMESTAMP '2013-01-01'),
o AS (SELECT DISTINCT order_id, website_session_id FROM web_orders)
SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(month(s.created_at) AS INTEGER) AS month,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2
"""


def weekly_seasonality(sessions: DataFrame, orders: DataFrame, end: str = "2013-01-01") -> DataFrame:
    """Sessions and orders per Sunday-first week, labelled by the first date seen."""
    so = session_orders(sessions.where(before("created_at", end)), orders)
    return (
        so.groupBy(*week_group("created_at"))
        .agg(F.min(F.to_date("created_at")).alias("week_start_date"),
             F.count("*").alias("sessions"), F.sum("orders").cast("bigint").alias("orders"))
        .select("week_start_date", "sessions", "orders")
    )


WEEKLY_SEASONALITY_SQL = """
WITH s AS (SELECT DISTINCT website_session_id, created_at FROM website_sessions
           WHERE created_at < TIMESTAMP '2013-01-01'),
o AS (SELECT DISTINCT order_id, website_session_id FROM web_orders)
SELECT MIN(CAST(s.created_at AS DATE)) AS week_start_date,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY CAST(s.created_at AS DATE) - CAST(dayofweek(s.created_at) AS INTEGER)
"""


def hour_weekday_profile(sessions: DataFrame, first: str = "2012-09-15", last: str = "2012-11-15",
                         distinct: bool = True) -> DataFrame:
    """Mean sessions per hour of day and weekday, to one place.

    Sessions are first counted per (date, hour); hours without sessions are
    absent. With ``distinct`` (the study's definition) equal counts on two
    days of the same weekday and hour count once in the mean.
    """
    per_hour = (
        sessions.where(between_days("created_at", first, last))
        .groupBy(F.to_date("created_at").alias("day"), F.hour("created_at").alias("hr"))
        .agg(F.count_distinct(SESSION).alias("n"))
        .select("hr", weekday_monday0("day").alias("wd"), "n")
    )
    if distinct:
        per_hour = per_hour.distinct()
    return per_hour.groupBy("hr").agg(
        *[F.round(F.avg(F.when(F.col("wd") == i, F.col("n"))), 1).alias(name)
          for i, name in enumerate(WEEKDAYS)])


HOUR_WEEKDAY_PROFILE_SQL = """
WITH d AS (
  SELECT CAST(created_at AS DATE) AS day, CAST(hour(created_at) AS INTEGER) AS hr,
         COUNT(DISTINCT website_session_id) AS n
  FROM website_sessions
  WHERE created_at BETWEEN TIMESTAMP '2012-09-15' AND TIMESTAMP '2012-11-15'
  GROUP BY 1, 2
),
w AS (SELECT DISTINCT hr, CAST(isodow(day) - 1 AS INTEGER) AS wd, n FROM d)
SELECT hr,
  ROUND(AVG(CASE WHEN wd = 0 THEN n END), 1) AS mon,
  ROUND(AVG(CASE WHEN wd = 1 THEN n END), 1) AS tue,
  ROUND(AVG(CASE WHEN wd = 2 THEN n END), 1) AS wed,
  ROUND(AVG(CASE WHEN wd = 3 THEN n END), 1) AS thu,
  ROUND(AVG(CASE WHEN wd = 4 THEN n END), 1) AS fri,
  ROUND(AVG(CASE WHEN wd = 5 THEN n END), 1) AS sat,
  ROUND(AVG(CASE WHEN wd = 6 THEN n END), 1) AS sun
FROM w GROUP BY hr
"""
