"""Data checks: declared constraints and cross-table integrity.

Spark does not enforce keys or NOT NULL, so these jobs count what a database
enforcing the declared constraints would reject, and which rows break the
links between the web tables.

Scale notes: each table is scanned once per check family; null counts are
``count_if`` columns of a single global aggregate (partial per task, one
final row), and duplicate keys come from one distinct-key aggregate, a
shuffle keyed by the id, so no key can gather more than its own copies.
Orphan checks compare per-key aggregates (one row per key on each side), so
a hot session is reduced map-side before any join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.joins import semi_join_checked
from storelens.operators.web import PAGEVIEW, SESSION


def constraint_counts(df: DataFrame, table_name: str, key: str,
                      not_null: Sequence[str] | None = None) -> DataFrame:
    """One row per checked column: total rows, NULL values and duplicate keys.

    ``duplicate_keys`` = rows - distinct non-NULL keys - NULL keys, reported on
    the key column and 0 on the others. ``not_null`` defaults to every column.
    """
    cols = list(not_null) if not_null is not None else df.columns
    stats = df.agg(
        F.count("*").alias("_rows"),
        F.count_distinct(key).alias("_keys"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    rows = []
    for i, c in enumerate(cols):
        dup = (F.col("_rows") - F.col("_keys") - F.col(f"_null_{cols.index(key)}")
               if c == key and key in cols else F.lit(0))
        rows.append(F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c.lower()).alias("column_name"),
            F.col("_rows").cast("bigint").alias("total_rows"),
            F.col(f"_null_{i}").cast("bigint").alias("null_values"),
            dup.cast("bigint").alias("duplicate_keys"),
        ))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def web_constraint_check(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Key and NOT NULL violations for each named table (key = its first column)."""
    parts = [constraint_counts(df, name, keys[name]) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def track_table_check(tracks: DataFrame, key: str = "id", recording: str = "track_id") -> DataFrame:
    """One row: rows, duplicate ids, NULL cells over all columns, repeated recordings."""
    null_cells = None
    for c in tracks.columns:
        n = F.count_if(F.col(c).isNull())
        null_cells = n if null_cells is None else null_cells + n
    return tracks.agg(
        F.count("*").alias("total_rows"),
        (F.count("*") - F.count_distinct(key)).alias("duplicate_ids"),
        null_cells.cast("bigint").alias("null_cells"),
        (F.count("*") - F.count_distinct(recording)).alias("duplicate_track_ids"),
    )


def _orphans(child: DataFrame, child_id: str, parent: DataFrame, link: str) -> DataFrame:
    """Child rows (one per child id) whose ``link`` value is absent from the parent.

    The absent link values are found from one row per link on each side (the
    child's links are reduced to distinct values map-side), so a link holding
    a large share of the child rows never reaches a single task as raw rows.
    The offending rows are then picked by a semi join with those link values,
    broadcast only after their number is counted and checked, and only they
    are searched for copies.
    """
    links = child.select(link).distinct()
    missing = links.join(parent.select(link).distinct(), link, "left_anti")
    return semi_join_checked(child.select(link, child_id), missing, [link]).dropDuplicates([child_id])


def _repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows that occur more than once: ``row_id`` and ``extra_copies``.

    Copies share their key, so whole rows are compared only where a key occurs
    more than once or is NULL.
    """
    keys = df.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    suspects = semi_join_checked(df, keys, [key]).unionByName(df.where(F.col(key).isNull()))
    return (suspects.groupBy(*df.columns).agg(F.count("*").alias("copies")).where("copies > 1")
            .select(F.col(key).alias("row_id"), (F.col("copies") - 1).alias("extra_copies")))


def integrity_findings(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                       items: DataFrame, refunds: DataFrame,
                       keys: dict[str, str]) -> dict[str, DataFrame]:
    """For each check, the offending rows (one DataFrame per check name).

    The id sets are computed with aggregates and anti joins. Each orphan check
    counts its missing link values up front (to choose the join); the rest
    stays lazy until written.
    """
    raw = {"website_sessions": sessions, "website_pageviews": pageviews, "web_orders": orders,
           "order_items": items, "order_item_refunds": refunds}
    repeated = None
    for name, df in raw.items():
        copies = _repeated_rows(df, keys[name]).select(F.lit(name).alias("table_name"), "row_id", "extra_copies")
        repeated = copies if repeated is None else repeated.unionByName(copies)
    first_sessions = sessions.where(F.col("is_repeat_session") == 0).where(F.col("user_id").isNotNull())
    two_firsts = (first_sessions.groupBy("user_id")
                  .agg(F.count_distinct(SESSION).alias("first_sessions"))
                  .where(F.col("first_sessions") > 1))
    twice = (refunds.groupBy("order_item_id")
             .agg(F.count_distinct("order_item_refund_id").alias("refunds"))
             .where(F.col("refunds") > 1))
    return {
        "pageview_without_session": _orphans(pageviews, PAGEVIEW, sessions, SESSION),
        "order_without_session": _orphans(orders, "order_id", sessions, SESSION),
        "item_without_order": _orphans(items, "order_item_id", orders, "order_id"),
        "refund_without_item": _orphans(refunds, "order_item_refund_id", items, "order_item_id"),
        "item_refunded_twice": twice,
        "repeated_rows": repeated,
        "user_with_two_first_sessions": two_firsts,
    }


def _bad_rows(name: str, df: DataFrame) -> Column:
    return F.sum("extra_copies") if name == "repeated_rows" else F.count("*")


def integrity_report(findings: dict[str, DataFrame]) -> DataFrame:
    """One row per check: the number of bad rows it found."""
    parts = [
        df.agg(F.coalesce(_bad_rows(name, df), F.lit(0)).cast("bigint").alias("bad_rows"))
        .select(F.lit(name).alias("check_name"), "bad_rows")
        for name, df in findings.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _constraint_sql(table: str, key: str, columns: Sequence[str]) -> str:
    rows = []
    for c in columns:
        dup = (f"COUNT(*) - COUNT(DISTINCT {key}) - COUNT(*) FILTER (WHERE {key} IS NULL)"
               if c == key else "0")
        rows.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS total_rows, "
                    f"COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS null_values, {dup} AS duplicate_keys "
                    f"FROM {table}")
    return "\nUNION ALL\n".join(rows)


WEB_COLUMNS = {
    "website_sessions": ["website_session_id", "created_at", "user_id", "is_repeat_session", "utm_source",
                         "utm_campaign", "utm_content", "device_type", "http_referer"],
    "website_pageviews": ["website_pageview_id", "created_at", "website_session_id", "pageview_url"],
    "web_orders": ["order_id", "created_at", "website_session_id", "user_id", "primary_product_id",
                   "items_purchased", "price_usd", "cogs_usd"],
    "order_items": ["order_item_id", "created_at", "order_id", "product_id", "is_primary_item",
                    "price_usd", "cogs_usd"],
    "order_item_refunds": ["order_item_refund_id", "created_at", "order_item_id", "order_id",
                           "refund_amount_usd"],
}

WEB_CONSTRAINT_CHECK_SQL = "\nUNION ALL\n".join(
    _constraint_sql(t, cols[0], cols) for t, cols in WEB_COLUMNS.items())

TRACK_TABLE_CHECK_SQL = """
SELECT COUNT(*) AS total_rows,
       COUNT(*) - COUNT(DISTINCT id) AS duplicate_ids,
       COUNT(*) * 18 - (COUNT(id) + COUNT(artist_name) + COUNT(track_name) + COUNT(track_id)
         + COUNT(popularity) + COUNT(danceability) + COUNT(energy) + COUNT(song_key) + COUNT(loudness)
         + COUNT(song_mode) + COUNT(speechiness) + COUNT(acousticness) + COUNT(instrumentalness)
         + COUNT(liveness) + COUNT(valence) + COUNT(tempo) + COUNT(duration_ms)
         + COUNT(time_signature)) AS null_cells,
       COUNT(*) - COUNT(DISTINCT track_id) AS duplicate_track_ids
FROM track_features
"""

WEB_INTEGRITY_REPORT_SQL = """
SELECT 'pageview_without_session' AS check_name, COUNT(DISTINCT website_pageview_id) AS bad_rows
FROM website_pageviews
WHERE website_session_id NOT IN (SELECT website_session_id FROM website_sessions)
UNION ALL
SELECT 'order_without_session', COUNT(DISTINCT order_id) FROM web_orders
WHERE website_session_id NOT IN (SELECT website_session_id FROM website_sessions)
UNION ALL
SELECT 'item_without_order', COUNT(DISTINCT order_item_id) FROM order_items
WHERE order_id NOT IN (SELECT order_id FROM web_orders)
UNION ALL
SELECT 'refund_without_item', COUNT(DISTINCT order_item_refund_id) FROM order_item_refunds
WHERE order_item_id NOT IN (SELECT order_item_id FROM order_items)
UNION ALL
SELECT 'item_refunded_twice', COUNT(*) FROM (
  SELECT order_item_id FROM order_item_refunds GROUP BY 1
  HAVING COUNT(DISTINCT order_item_refund_id) > 1)
UNION ALL
SELECT 'repeated_rows',
  (SELECT COUNT(*) FROM website_sessions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM website_sessions))
  + (SELECT COUNT(*) FROM website_pageviews) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM website_pageviews))
  + (SELECT COUNT(*) FROM web_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM web_orders))
  + (SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items))
  + (SELECT COUNT(*) FROM order_item_refunds)
  - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_item_refunds))
UNION ALL
SELECT 'user_with_two_first_sessions', COUNT(*) FROM (
  SELECT user_id FROM website_sessions WHERE is_repeat_session = 0 AND user_id IS NOT NULL
  GROUP BY 1 HAVING COUNT(DISTINCT website_session_id) > 1)
"""
