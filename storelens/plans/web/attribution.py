"""Multi-touch attribution: credit each order to the channels of the buyer's journey.

An order's journey is every session of its buyer up to and including the
session that placed it, ordered by (created_at, session id). Each channel
group gets the share of those sessions that came through it (linear
credit), so an order's credits sum to 1 and its revenue is split the same
way. Orders of visitors without a user id have a journey of one session.

Scale notes: journeys are never expanded into (order, session) pairs. The
per-channel session counts up to each session are running totals per buyer
(:func:`storelens.operators.running.running_totals`), which stay spread over
many tasks even when one visitor owns a large share of all sessions. Orders
then join their own session's running counts on the session id, and each
order fans out to at most one row per channel group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.joins import computed_once
from storelens.operators.running import following_values, running_totals
from storelens.operators.web import SESSION, distinct_sessions
from storelens.plans.web.visitors import channel_group

CHANNELS = ["direct_type_in", "organic_search", "paid_brand", "paid_nonbrand", "paid_social", "check logic"]


def _slot(name: str) -> str:
    return "ch_" + name.replace(" ", "_")


def journey_counts(sessions: DataFrame) -> DataFrame:
    """Per session: the buyer's sessions so far in each channel group, and in total."""
    s = distinct_sessions(sessions).select(
        SESSION, "created_at", "user_id",
        F.when(F.col("user_id").isNull(), F.col(SESSION)).alias("_solo"),
        channel_group().alias("channel_group"))
    flags = s.select("*", *[(F.col("channel_group") == c).cast("long").alias(_slot(c)) for c in CHANNELS])
    return running_totals(flags, ["user_id", "_solo"], ["created_at", SESSION],
                          [_slot(c) for c in CHANNELS], prefix="upto_")


def visitor_journey_attribution(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per (order, channel group) in the buyer's journey.

    Columns: order_id, user_id, channel_group, touch_sessions (journey
    sessions through that channel), journey_sessions, credit
    (touch_sessions / journey_sessions), credited_revenue (price × credit, as
    DOUBLE; NULL when the price is unknown) and is_last_touch (the channel of
    the ordering session). Orders whose session is absent drop out.
    """
    counts = journey_counts(sessions)
    total = None
    for c in CHANNELS:
        col = F.col(f"upto_{_slot(c)}")
        total = col if total is None else total + col
    o = orders.dropDuplicates(["order_id"]).select("order_id", SESSION, "price_usd")
    per_order = o.join(counts, SESSION).select(
        "order_id", "user_id", "price_usd", F.col("channel_group").alias("_last"),
        total.alias("journey_sessions"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("channel_group"),
                                     F.col(f"upto_{_slot(c)}").alias("touch_sessions"))
                            for c in CHANNELS])).alias("_t"))
    return (per_order.where(F.col("_t.touch_sessions") > 0)
            .select(
                "order_id", "user_id", F.col("_t.channel_group").alias("channel_group"),
                F.col("_t.touch_sessions").alias("touch_sessions"), "journey_sessions",
                (F.col("_t.touch_sessions") / F.col("journey_sessions")).alias("credit"),
                (F.col("price_usd").cast("double") * F.col("_t.touch_sessions")
                 / F.col("journey_sessions")).alias("credited_revenue"),
                (F.col("_t.channel_group") == F.col("_last")).alias("is_last_touch")))


def channel_credit_summary(attribution: DataFrame) -> DataFrame:
    """Per channel group: orders touched, credited orders, credited revenue, last touches.

    Summing the credits of all channel groups gives the number of attributed
    orders, and summing credited revenue gives their known revenue.
    """
    return attribution.groupBy("channel_group").agg(
        F.count("*").alias("orders_touched"),
        F.sum("credit").alias("credited_orders"),
        F.sum("credited_revenue").alias("credited_revenue"),
        F.count_if("is_last_touch").alias("last_touch_orders"),
    )


ORDER, LOST = "order", "lost"


def channel_moves(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """How often visitors' journeys go from one channel group to the next: ``channel_group``, ``next``, ``moves``.

    A journey ends in ``order`` at a session that placed one, and the visitor's
    next session begins a new one; a journey without an order ends in ``lost``.
    The group before a journey's first session is null.
    """
    placed = orders.select(SESSION).distinct().withColumn("placed", F.lit(True))
    visits = distinct_sessions(sessions.where(F.col("user_id").isNotNull()).select(
        "user_id", SESSION, channel_group().alias("channel_group"))).join(placed, SESSION, "left")
    steps = following_values(visits, ["user_id"], SESSION, "channel_group", "following")
    moves = computed_once(steps.groupBy("channel_group", F.when(F.col("placed"), ORDER).otherwise(
        F.coalesce("following", F.lit(LOST))).alias("next")).agg(
        F.count("*").alias("moves"), F.count(SESSION).alias("_with_id")))
    # Journeys begin at the sessions that no move leads to. One without an id begins none; the next session does.
    begun = (moves.select(F.col("channel_group").alias("next"), "_with_id")
             .union(moves.where(~F.col("next").isin(ORDER, LOST)).select("next", -F.col("_with_id")))
             .groupBy("next").agg(F.sum("_with_id").alias("moves")).where(F.col("moves") > 0))
    return moves.drop("_with_id").union(begun.select(F.lit(None), "next", "moves"))


def order_chance(begin: np.ndarray, moves: np.ndarray, ordered: np.ndarray) -> float:
    """Chance that a walk over the groups ends in an order, by the shares of its beginnings, moves and orders."""
    return float(begin @ np.linalg.solve(np.eye(len(begin)) - moves, ordered))


def channel_removal_effect(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """The share of orders that would be lost if visitors no longer came through a channel group.

    Journeys are taken as walks in which each move depends on the present
    group only. Without a group, every beginning in it and every move into it
    is lost. Only the counts of moves between groups come to the driver.
    """
    counts = {(r["channel_group"], r["next"]): r["moves"] for r in channel_moves(sessions, orders).collect()}
    groups = sorted({group for group, _ in counts if group is not None})
    table = np.array([[counts.get((a, b), 0) for b in (*groups, ORDER)] for a in (None, *groups)], dtype=float)
    totals = np.array([sum(n for (group, _), n in counts.items() if group == a) for a in (None, *groups)], dtype=float)
    shares = table.reshape(len(groups) + 1, -1) / np.maximum(totals, 1)[:, None]
    begin, moves, ordered = shares[0, :-1], shares[1:, :-1], shares[1:, -1]
    rows = []
    whole = order_chance(begin, moves, ordered)
    for i, group in enumerate(groups):
        stay = np.delete(np.arange(len(groups)), i)
        left = order_chance(begin[stay], moves[np.ix_(stay, stay)], ordered[stay])
        rows.append((group, int(totals[i + 1]), 1 - left / whole if whole else None))
    return sessions.sparkSession.createDataFrame(rows, "channel_group string, sessions long, removal_effect double")
