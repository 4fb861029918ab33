"""Digital media store reports.

``db`` maps table names to DataFrames:

- ``artists`` (artist_id, name)
- ``albums`` (album_id, title, artist_id)
- ``tracks`` (track_id, name, album_id)
- ``employees`` (employee_id, first_name, last_name, title, reports_to)
- ``customers`` (customer_id, first_name, last_name, support_rep_id, country)
- ``invoices`` (invoice_id, customer_id, billing_country, total); without a
  billing country of their own, invoices go to the customer's country
- ``invoice_items`` (invoice_line_id, invoice_id, track_id)

Invoice lines are the large table; the catalogue tables are small but are
never broadcast blindly: joins are left to the planner, whose adaptive
execution broadcasts a side only after measuring it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.joins import computed_once, join_split_hot_keys
from storelens.operators.ranking import top_per_group

SUPPORT_AGENT = "Sales Support Agent"
DB = Mapping[str, DataFrame]


def media_tracklist(db: DB) -> DataFrame:
    """Artist, album and track name of every track."""
    t = db["tracks"].select(F.col("name").alias("track_name"), "album_id")
    al = db["albums"].select("album_id", F.col("title").alias("album"), "artist_id")
    ar = db["artists"].select("artist_id", F.col("name").alias("artist"))
    return t.join(al, "album_id").join(ar, "artist_id").select("artist", "album", "track_name")


def media_supervisors(db: DB) -> DataFrame:
    """Each employee with the names of the person they report to (NULL at the root)."""
    e = db["employees"].alias("e")
    boss = db["employees"].alias("b")
    return e.join(boss, F.col("e.reports_to") == F.col("b.employee_id"), "left").select(
        F.col("e.employee_id").alias("employee_id"),
        F.col("e.first_name").alias("employee_first_name"),
        F.col("e.last_name").alias("employee_last_name"),
        F.col("b.first_name").alias("supervisor_first_name"),
        F.col("b.last_name").alias("supervisor_last_name"))


def _agents(db: DB, title: str) -> DataFrame:
    return (db["employees"].where(F.col("title") == title)
            .select(F.col("employee_id").alias("support_rep_id"),
                    F.col("first_name").alias("agent_first_name"),
                    F.col("last_name").alias("agent_last_name")))


def _agent_invoices(db: DB, title: str) -> DataFrame:
    country = [] if "billing_country" in db["invoices"].columns else [F.col("country").alias("billing_country")]
    customers = db["customers"].select("customer_id", "support_rep_id",
                                       F.col("first_name").alias("customer_first_name"),
                                       F.col("last_name").alias("customer_last_name"), *country)
    return db["invoices"].join(customers, "customer_id").join(_agents(db, title), "support_rep_id")


def media_agent_sales(db: DB, title: str = SUPPORT_AGENT) -> DataFrame:
    """Invoice totals per support agent, rounded half up to 2 places."""
    return (_agent_invoices(db, title)
            .groupBy(F.col("support_rep_id").alias("employee_id"),
                     F.col("agent_first_name").alias("first_name"),
                     F.col("agent_last_name").alias("last_name"))
            .agg(F.round(F.sum("total"), 2).cast("decimal(22,2)").alias("sales")))


def media_agent_invoices(db: DB, title: str = SUPPORT_AGENT) -> DataFrame:
    """Every invoice of each support agent's customers, with the agent's names."""
    return _agent_invoices(db, title).select(
        "invoice_id", F.col("agent_first_name").alias("first_name"),
        F.col("agent_last_name").alias("last_name"))


def media_invoice_details(db: DB, title: str = SUPPORT_AGENT) -> DataFrame:
    """Per invoice: customer names, billing country, total and agent names."""
    return _agent_invoices(db, title).select(
        "invoice_id", "customer_first_name", "customer_last_name", "billing_country", "total",
        "agent_first_name", "agent_last_name")


def media_invoice_lines(db: DB) -> DataFrame:
    """Track and artist name of every invoice line; the artist comes through the album."""
    t = db["tracks"].select("track_id", F.col("name").alias("track_name"), "album_id")
    al = db["albums"].select("album_id", "artist_id")
    ar = db["artists"].select("artist_id", F.col("name").alias("artist"))
    catalogue = t.join(al, "album_id").join(ar, "artist_id")
    return (db["invoice_items"].select("invoice_line_id", "track_id").join(catalogue, "track_id")
            .select("invoice_line_id", "track_name", "artist"))


def _purchased_lines(db: DB) -> DataFrame:
    """Invoice lines with their customer and the track's album and artist."""
    t = db["tracks"].select("track_id", "album_id")
    al = db["albums"].select("album_id", "artist_id", F.col("title").alias("album_title"))
    ar = db["artists"].select("artist_id", F.col("name").alias("artist"))
    inv = db["invoices"].select("invoice_id", "customer_id")
    catalogue = t.join(al, "album_id").join(ar, "artist_id")
    return (db["invoice_items"].select("invoice_id", "track_id").join(inv, "invoice_id")
            .join(catalogue, "track_id"))


def media_top_fans(db: DB) -> DataFrame:
    """Per artist, every customer with the most purchased lines of that artist (ties kept).

    Counts are aggregated per (customer, artist), then the best rows per
    artist are kept with :func:`top_per_group`: no window holds a whole
    artist's rows in one task, and a hot artist is joined by broadcast.
    """
    customers = db["customers"].select(F.col("customer_id"), "first_name", "last_name")
    counts = (_purchased_lines(db).join(customers, "customer_id")
              .groupBy("customer_id", "first_name", "last_name", "artist")
              .agg(F.count("*").alias("track_purchases")))
    return top_per_group(counts, ["artist"], "track_purchases").select(
        F.col("customer_id").alias("cust_id"), "first_name", "last_name", "artist", "track_purchases")


def media_complete_albums(db: DB) -> DataFrame:
    """Customers who bought every track of an album, across all their invoices.

    Relational division: every track carries the size of its album, so the
    distinct tracks bought per (customer, album) are compared with it where
    they are counted. Repeat purchases of a track count once. Only complete
    albums are checkpointed to the shared checkpoint folder and joined to
    their titles, with albums that many customers completed split off and
    joined by broadcast.
    """
    tracks = db["tracks"].select("track_id", "album_id").distinct()
    album_size = tracks.groupBy("album_id").agg(F.count("*").alias("_size"))
    inv = db["invoices"].select("invoice_id", "customer_id")
    complete = computed_once(
        db["invoice_items"].select("invoice_id", "track_id").join(inv, "invoice_id")
        .select("customer_id", "track_id").distinct()
        .join(tracks.join(album_size, "album_id"), "track_id")
        .groupBy("customer_id", "album_id", "_size").agg(F.count("*").alias("track_count_per_order"))
        .where(F.col("track_count_per_order") == F.col("_size")).drop("_size"))
    albums = db["albums"].select("album_id", F.col("title").alias("album_title"))
    titles = computed_once(albums.join(complete.groupBy("album_id").agg(F.count("*").alias("_rows")), "album_id"))
    customers = db["customers"].select("customer_id", "first_name", "last_name")
    return (join_split_hot_keys(complete, titles, "album_id", "_rows").join(customers, "customer_id")
            .select("customer_id", "first_name", "last_name", "album_id", "album_title",
                    "track_count_per_order"))
