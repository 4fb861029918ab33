"""Repeat visitors: how often and how soon users return, through which channels, and their value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.dates import between_days
from storelens.functions.metrics import ratio
from storelens.operators.running import following_values, running_totals
from storelens.operators.web import SESSION, distinct_sessions, order_totals, session_orders


def returning_visitors(sessions: DataFrame, first: str, last: str) -> DataFrame:
    """One row per user first seen in scope: ``first_at``, ``repeats`` and ``second_at``.

    A user's first session is their lowest-id session flagged as new; repeats
    are sessions flagged as repeats with a higher id. Whether a new session
    came before follows from a running count per user, which spreads a hot
    visitor's sessions over many tasks.
    """
    s = distinct_sessions(sessions.where(F.col("user_id").isNotNull() & between_days("created_at", first, last)))
    new = (F.col("is_repeat_session") == 0).cast("int")
    seen = running_totals(s.select("user_id", SESSION, "created_at", "is_repeat_session", new.alias("new")),
                          ["user_id"], [SESSION], ["new"])
    repeat = (F.col("is_repeat_session") == 1) & (F.col("running_new") >= 1)
    return (
        seen.groupBy("user_id")
        .agg(F.min_by("created_at", F.when(F.col("new") == 1, F.col(SESSION))).alias("first_at"),
             F.count_if(repeat).alias("repeats"),
             F.min_by("created_at", F.when(repeat, F.col(SESSION))).alias("second_at"))
        .where(F.col("first_at").isNotNull())
    )


def repeat_visit_distribution(sessions: DataFrame, first: str = "2014-01-01",
                              last: str = "2014-11-01") -> DataFrame:
    """Users first seen in scope, by how many times they came back in scope (0 included)."""
    return (returning_visitors(sessions, first, last)
            .groupBy(F.col("repeats").alias("repeat_sessions")).agg(F.count("*").alias("users")))


_USERS_CTE = """
WITH s AS (
  SELECT DISTINCT website_session_id, user_id, is_repeat_session, created_at FROM website_sessions
  WHERE user_id IS NOT NULL AND created_at BETWEEN TIMESTAMP '{first}' AND TIMESTAMP '{last}'
),
f AS (SELECT user_id, MIN(website_session_id) AS first_id FROM s WHERE is_repeat_session = 0 GROUP BY user_id),
r AS (
  SELECT f.user_id, f.first_id, s.website_session_id AS repeat_id
  FROM f JOIN s ON s.user_id = f.user_id AND s.is_repeat_session = 1 AND s.website_session_id > f.first_id
)
"""

REPEAT_VISIT_DISTRIBUTION_SQL = _USERS_CTE.format(first="2014-01-01", last="2014-11-01") + """
, c AS (SELECT f.user_id, COUNT(r.repeat_id) AS n FROM f LEFT JOIN r ON r.user_id = f.user_id GROUP BY f.user_id)
SELECT n AS repeat_sessions, COUNT(*) AS users FROM c GROUP BY n
"""


def time_to_repeat(sessions: DataFrame, first: str = "2014-01-01", last: str = "2014-11-03") -> DataFrame:
    """Calendar days from a user's first session to their earliest repeat (one row)."""
    per_user = returning_visitors(sessions, first, last).select(
        F.datediff(F.to_date("second_at"), F.to_date("first_at")).alias("days"))
    return per_user.agg(F.avg("days").alias("avg_days_before_repeat"),
                        F.min("days").alias("min_days_before_repeat"),
                        F.max("days").alias("max_days_before_repeat"))


TIME_TO_REPEAT_SQL = _USERS_CTE.format(first="2014-01-01", last="2014-11-03") + """
, n AS (SELECT user_id, first_id, MIN(repeat_id) AS next_id FROM r GROUP BY user_id, first_id),
d AS (
  SELECT n.user_id,
         CAST(CAST(b.created_at AS DATE) - CAST(a.created_at AS DATE) AS INTEGER) AS days
  FROM n JOIN s a ON a.website_session_id = n.first_id JOIN s b ON b.website_session_id = n.next_id
)
SELECT AVG(days) AS avg_days_before_repeat, MIN(days) AS min_days_before_repeat,
       MAX(days) AS max_days_before_repeat
FROM d
"""


def channel_group():
    """Channel of a session: first matching rule wins."""
    camp, src, ref = F.col("utm_campaign"), F.col("utm_source"), F.col("http_referer")
    return (
        F.when(camp.isNull() & ref.isNull(), "direct_type_in")
        .when(camp.isNull(), "organic_search")
        .when(camp == "brand", "paid_brand")
        .when(camp == "nonbrand", "paid_nonbrand")
        .when(src == "socialbook", "paid_social")
        .otherwise("check logic")
    )


def repeat_channel_mix(sessions: DataFrame, first: str = "2014-01-01", last: str = "2014-11-05") -> DataFrame:
    """First and repeat sessions per channel group, most repeats first."""
    s = distinct_sessions(sessions.where(between_days("created_at", first, last)))
    return (
        s.groupBy(channel_group().alias("channel_group"))
        .agg(F.count_if(F.col("is_repeat_session") == 0).alias("first_sessions"),
             F.count_if(F.col("is_repeat_session") == 1).alias("repeat_sessions"))
        .orderBy(F.desc("repeat_sessions"), "channel_group")
    )


REPEAT_CHANNEL_MIX_SQL = """
WITH s AS (
  SELECT DISTINCT website_session_id, is_repeat_session, utm_source, utm_campaign, http_referer
  FROM website_sessions WHERE created_at BETWEEN TIMESTAMP '2014-01-01' AND TIMESTAMP '2014-11-05'
)
SELECT CASE WHEN utm_campaign IS NULL AND http_referer IS NULL THEN 'direct_type_in'
            WHEN utm_campaign IS NULL THEN 'organic_search'
            WHEN utm_campaign = 'brand' THEN 'paid_brand'
            WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
            WHEN utm_source = 'socialbook' THEN 'paid_social'
            ELSE 'check logic' END AS channel_group,
       COUNT(CASE WHEN is_repeat_session = 0 THEN 1 END) AS first_sessions,
       COUNT(CASE WHEN is_repeat_session = 1 THEN 1 END) AS repeat_sessions
FROM s GROUP BY 1 ORDER BY repeat_sessions DESC
"""


def new_vs_repeat_value(sessions: DataFrame, orders: DataFrame, first: str = "2014-01-01",
                        last: str = "2014-11-08") -> DataFrame:
    """Conversion and revenue per session of new against repeat sessions."""
    so = session_orders(sessions.where(between_days("created_at", first, last)), orders)
    return (
        so.groupBy("is_repeat_session")
        .agg(F.count("*").alias("sessions"), F.sum("orders").alias("n_orders"), F.sum("revenue").alias("revenue"))
        .select("is_repeat_session", "sessions", ratio("n_orders", "sessions").alias("conv_rate"),
                ratio("revenue", "sessions").alias("rev_per_session"))
    )


NEW_VS_REPEAT_VALUE_SQL = """
WITH s AS (SELECT DISTINCT website_session_id, is_repeat_session FROM website_sessions
           WHERE created_at BETWEEN TIMESTAMP '2014-01-01' AND TIMESTAMP '2014-11-08'),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM web_orders)
SELECT s.is_repeat_session, COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id)::DOUBLE / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS conv_rate,
       SUM(o.price_usd)::DOUBLE / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS rev_per_session
FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY s.is_repeat_session
"""


def visitor_cohort_value(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of first visit and month since: visitors active, their orders and revenue, and value so far.

    A visitor's first session has the lowest id; visitors whose first session
    is flagged as a repeat were there before the data and are left out, as are
    sessions without a user. Each session counts with its orders in its own
    month. Sessions are reduced to a row per visitor and month before anything
    is gathered by visitor, so a hot visitor has few rows.
    """
    seen = distinct_sessions(sessions.where(F.col("user_id").isNotNull())).join(order_totals(orders), SESSION, "left")
    monthly = (
        seen.groupBy("user_id", F.trunc(F.to_date("created_at"), "month").alias("month"))
        .agg(F.min(F.struct(SESSION, "created_at", "is_repeat_session")).alias("_first"),
             F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
             F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
        .withColumn("_first", F.min("_first").over(Window.partitionBy("user_id")))
        .where("_first.is_repeat_session = 0")
        .withColumn("cohort_month", F.trunc(F.to_date("_first.created_at"), "month"))
    )
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    cohorts = monthly.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count("*").alias("active_visitors"), F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    cohort = Window.partitionBy("cohort_month")
    # Every visitor is active in the month of their first visit.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_visitors"))).over(cohort)
    so_far = F.sum(F.when(F.col("months_since") >= 0, F.col("revenue")).otherwise(0)).over(cohort.orderBy("months_since"))
    return cohorts.select("cohort_month", "months_since", everyone.alias("cohort_visitors"), "active_visitors",
                          "orders", "revenue", ratio(so_far, everyone).alias("value_to_date"))


VISITOR_COHORT_VALUE_SQL = """
WITH s AS (
  SELECT DISTINCT website_session_id, user_id, created_at, is_repeat_session
  FROM website_sessions WHERE user_id IS NOT NULL
),
f AS (
  SELECT user_id, date_trunc('month', arg_min(created_at, website_session_id))::DATE AS cohort_month
  FROM s GROUP BY user_id HAVING arg_min(is_repeat_session, website_session_id) <> 1
),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM web_orders),
m AS (
  SELECT cohort_month, date_diff('month', cohort_month, date_trunc('month', s.created_at)::DATE)::INT AS months_since,
         COUNT(DISTINCT s.user_id) AS active_visitors, COUNT(o.order_id) AS orders,
         COALESCE(SUM(o.price_usd), 0) AS revenue
  FROM s JOIN f ON f.user_id = s.user_id LEFT JOIN o ON o.website_session_id = s.website_session_id
  GROUP BY ALL
),
c AS (SELECT cohort_month, COUNT(*) AS cohort_visitors FROM f GROUP BY cohort_month)
SELECT cohort_month, months_since, cohort_visitors, active_visitors, orders, revenue,
       SUM(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since)::DOUBLE / cohort_visitors AS value_to_date
FROM m JOIN c USING (cohort_month)
"""


def return_survival(sessions: DataFrame) -> DataFrame:
    """The share of new visitors who have not come back after so many days (Kaplan-Meier).

    Visitors who haven't returned yet count as long as they were observed, up
    to the last session of the table. One row for each number of days after
    which someone returned. Visitors whose first known session is flagged as a
    repeat are left out: their real first visit is unknown.
    """
    visits = sessions.where(F.col("user_id").isNotNull()).select(
        "user_id", SESSION, F.to_date("created_at").alias("day"), "is_repeat_session")
    visits = following_values(visits, ["user_id"], SESSION, "day", "next_day")
    first = visits.groupBy("user_id").agg(F.min_by(F.struct("is_repeat_session", "day", "next_day"), SESSION).alias("first"))
    until = F.coalesce("first.next_day", sessions.select(F.to_date(F.max("created_at"))).scalar())
    by_days = (first.where("first.is_repeat_session = 0")
               .groupBy(F.date_diff(until, "first.day").alias("days"))
               .agg(F.count("*").alias("visitors"), F.count("first.next_day").alias("returned")))
    # One row for each number of days, so the windows below don't grow with the visitors.
    at_risk = by_days.withColumn("at_risk", F.sum("visitors").over(Window.orderBy(F.desc("days"))))
    share = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.where("returned > 0").select("days", "at_risk", "returned", share.alias("not_back"))


RETURN_SURVIVAL_SQL = """
WITH s AS (
  SELECT DISTINCT website_session_id, user_id, is_repeat_session, CAST(created_at AS DATE) AS day
  FROM website_sessions WHERE user_id IS NOT NULL
),
n AS (
  SELECT *, LEAD(day) OVER w AS next_day, ROW_NUMBER() OVER w AS visit
  FROM s WINDOW w AS (PARTITION BY user_id ORDER BY website_session_id)
),
v AS (
  SELECT COALESCE(next_day, (SELECT CAST(MAX(created_at) AS DATE) FROM website_sessions)) - day AS days, next_day
  FROM n WHERE visit = 1 AND is_repeat_session = 0
),
d AS (SELECT days, COUNT(*) AS visitors, COUNT(next_day) AS returned FROM v GROUP BY days),
r AS (SELECT *, SUM(visitors) OVER (ORDER BY days DESC) AS at_risk FROM d)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
       PRODUCT(1 - returned / at_risk) OVER (ORDER BY days) AS not_back
FROM r WHERE returned > 0
"""
