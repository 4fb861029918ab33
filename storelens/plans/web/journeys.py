"""How visitors move through the site: campaign funnels and page-to-page moves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.metrics import ratio
from storelens.operators.running import following_values
from storelens.operators.web import PAGEVIEW, SESSION, URL, distinct_sessions

CAMPAIGN_STEPS = {
    "to_products": ("/products",),
    "to_product_page": ("/the-woolly-walrus", "/the-moss-dragon", "/the-pocket-otter", "/the-meadow-fox-mini"),
    "to_cart": ("/cart",),
    "to_shipping": ("/shipping",),
    "to_billing": ("/billing", "/billing-2"),
    "to_thankyou": ("/thank-you-for-your-order",),
}
EXIT = "(exit)"


def campaign_funnels(sessions: DataFrame, pageviews: DataFrame, where: Column | None = None,
                     steps: Mapping[str, Sequence[str]] = CAMPAIGN_STEPS) -> DataFrame:
    """Sessions of each source and campaign that reach each step of a purchase.

    ``where`` chooses the traffic, such as ``F.col("device_type") == "mobile"``;
    by default all sessions count. A step is reached by any view of one of its
    URLs, in any order. NULL sources and campaigns are values of their own.
    The last rate is sessions reaching the last step over all sessions.
    """
    chosen = distinct_sessions(sessions if where is None else sessions.where(where))
    urls = [url for step in steps.values() for url in step]
    reached = (pageviews.where(F.col(URL).isin(urls)).groupBy(SESSION)
               .agg(*[F.max(F.col(URL).isin(list(step))).alias(name) for name, step in steps.items()]))
    last = list(steps)[-1]
    return (chosen.select(SESSION, "utm_source", "utm_campaign").join(reached, SESSION, "left")
            .groupBy("utm_source", "utm_campaign")
            .agg(F.count("*").alias("sessions"), *[F.count_if(name).alias(name) for name in steps])
            .withColumn(f"{last.removeprefix('to_')}_rt", ratio(last, "sessions")))


CAMPAIGN_FUNNELS_SQL = """
WITH s AS (SELECT DISTINCT website_session_id, utm_source, utm_campaign FROM website_sessions),
f AS (
  SELECT s.website_session_id, s.utm_source, s.utm_campaign,
    MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS f1,
    MAX(CASE WHEN pageview_url IN ('/the-woolly-walrus', '/the-moss-dragon', '/the-pocket-otter',
                                   '/the-meadow-fox-mini') THEN 1 ELSE 0 END) AS f2,
    MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS f3,
    MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS f4,
    MAX(CASE WHEN pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS f5,
    MAX(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS f6
  FROM s LEFT JOIN website_pageviews p ON p.website_session_id = s.website_session_id
  GROUP BY ALL
)
SELECT utm_source, utm_campaign, COUNT(*) AS sessions, SUM(f1) AS to_products, SUM(f2) AS to_product_page,
       SUM(f3) AS to_cart, SUM(f4) AS to_shipping, SUM(f5) AS to_billing, SUM(f6) AS to_thankyou,
       SUM(f6)::DOUBLE / COUNT(*) AS thankyou_rt
FROM f GROUP BY utm_source, utm_campaign
"""


def page_transitions(pageviews: DataFrame) -> DataFrame:
    """Moves from each page to the next one of the session, or to ``(exit)``, and their share of the page's views.

    A page is a URL without its query string; NULL is a page. Views follow each
    other by pageview id. A session of any length is spread over several tasks.
    """
    views = pageviews.select(SESSION, PAGEVIEW, F.struct(F.substring_index(URL, "?", 1).alias("page")).alias("_view"))
    moves = following_values(views, [SESSION], PAGEVIEW, "_view", "_next")
    next_page = F.when(F.col("_next").isNull(), EXIT).otherwise(F.col("_next.page"))
    counted = moves.groupBy(F.col("_view.page").alias("page"), next_page.alias("next_page")).agg(
        F.count("*").alias("moves"))
    return counted.withColumn("share", ratio("moves", F.sum("moves").over(Window.partitionBy("page"))))


PAGE_TRANSITIONS_SQL = """
WITH v AS (
  SELECT DISTINCT website_pageview_id AS id, website_session_id AS s, split_part(pageview_url, '?', 1) AS page
  FROM website_pageviews
),
n AS (
  SELECT page, CASE WHEN id = MAX(id) OVER (PARTITION BY s) THEN '(exit)'
                    ELSE LEAD(page) OVER (PARTITION BY s ORDER BY id) END AS next_page
  FROM v
)
SELECT page, next_page, COUNT(*) AS moves, COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY page) AS share
FROM n GROUP BY page, next_page
"""
