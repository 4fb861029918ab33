"""Session-level builders for the clickstream studies.

The raw tables repeat some rows exactly; rows with equal ids are copies. The
builders therefore count distinct ids and de-duplicate by key before joining,
so a session never gains weight from a repeated row.

Scale notes: every builder is one hash (or sort) aggregate keyed by the session
id, planned as partial aggregation on the map side plus one shuffle. A crawler
session holding a large share of all pageviews is collapsed by the partial
aggregate inside each map task, so no single reducer receives its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.joins import prune_to_keys

SESSION = "website_session_id"
PAGEVIEW = "website_pageview_id"
URL = "pageview_url"


def paid_search(source: str = "gsearch", campaign: str = "nonbrand") -> Column:
    """Paid search traffic: one source and campaign, matched exactly."""
    return (F.col("utm_source") == source) & (F.col("utm_campaign") == campaign)


def studied_traffic(where: Column | None) -> Column:
    """The traffic that a study is about: ``where``, by default nonbrand paid search."""
    return paid_search() if where is None else where


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session id (repeated rows are identical copies)."""
    return sessions.dropDuplicates([SESSION])


def order_totals(orders: DataFrame, product_ids: Sequence[int] = ()) -> DataFrame:
    """Per session: distinct orders, revenue and items, plus orders per primary product."""
    aggs = [
        F.count("order_id").alias("orders"),
        F.sum("price_usd").alias("revenue"),
        F.sum("items_purchased").alias("items"),
    ]
    aggs += [F.count_if(F.col("primary_product_id") == p).alias(f"product_{p}_orders")
             for p in product_ids]
    return orders.dropDuplicates(["order_id"]).groupBy(SESSION).agg(*aggs)


def session_orders(sessions: DataFrame, orders: DataFrame,
                   product_ids: Sequence[int] = ()) -> DataFrame:
    """Distinct sessions left-joined to their order totals.

    ``orders`` is 0 for a session without orders; ``revenue`` and ``items`` are
    NULL then. Both sides are hash-partitioned by the session id, so the join
    reuses that partitioning instead of shuffling again.

    Orders are first pruned to the given sessions where they lie, when the
    counted session set is small enough to broadcast, so a study of a short
    window does not shuffle the whole order history. The left join keeps only
    those sessions, so the result is the same either way.
    """
    pruned = prune_to_keys(orders, sessions, [SESSION])
    joined = distinct_sessions(sessions).join(order_totals(pruned, product_ids), SESSION, "left")
    zero_cols = ["orders"] + [f"product_{p}_orders" for p in product_ids]
    return joined.fillna(0, subset=zero_cols)


def session_landing(pageviews: DataFrame, eligible: Column | None = None) -> DataFrame:
    """Per session: landing page, its time and whether the session bounced.

    The landing page is the URL of the lowest pageview id among ``eligible``
    views (id order, not time order). Bouncing looks at all the session's
    views in ``pageviews``: one distinct pageview id means min id = max id.
    Sessions without an eligible view are dropped.
    """
    elig_id = F.col(PAGEVIEW) if eligible is None else F.when(eligible, F.col(PAGEVIEW))
    return (
        pageviews.groupBy(SESSION)
        .agg(
            F.min(elig_id).alias("landing_pageview_id"),
            F.min_by(URL, elig_id).alias("landing_page"),
            F.min_by("created_at", elig_id).alias("landing_at"),
            F.min(PAGEVIEW).alias("first_pageview_id"),
            F.max(PAGEVIEW).alias("last_pageview_id"),
        )
        .where(F.col("landing_pageview_id").isNotNull())
        .withColumn("bounced", F.col("first_pageview_id") == F.col("last_pageview_id"))
    )


def step_flags(pageviews: DataFrame, steps: dict[str, str], scope: Column | None = None,
               key: Sequence[str] = (SESSION,)) -> DataFrame:
    """Per key: a 0/1 flag per named step URL, over views in ``scope``.

    Order between steps is not required. One aggregate of ``max`` flags.
    """
    aggs = []
    for name, url in steps.items():
        cond = F.col(URL) == url
        if scope is not None:
            cond = cond & scope
        aggs.append(F.max(F.when(cond, 1).otherwise(0)).alias(name))
    return pageviews.groupBy(*key).agg(*aggs)


def first_view_id(pageviews: DataFrame, url: str) -> Column:
    """Scalar subquery: the lowest pageview id with exactly ``url`` (NULL if none)."""
    return pageviews.where(F.col(URL) == url).select(F.min(PAGEVIEW)).scalar()
