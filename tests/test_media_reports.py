"""Media store reports on a small made-up store, with results worked out by hand.

One artist, album and track have no name, a customer bought a track twice, and
one customer's representative is no support agent.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from storelens.plans import media


@pytest.fixture(scope="module")
def db(spark):
    make = spark.createDataFrame
    return {
        "artists": make([(1, "Ash"), (2, None)], "artist_id long, name string"),
        "albums": make([(1, "First", 1), (2, None, 2)], "album_id long, title string, artist_id long"),
        "tracks": make([(1, "One", 1), (2, "Two", 1), (3, None, 2)], "track_id long, name string, album_id long"),
        "employees": make([(0, "Ida", "Root", "Staff", None), (1, "Max", "Help", "Sales Support Agent", 0)],
                          "employee_id long, first_name string, last_name string, title string, reports_to long"),
        "customers": make([(1, "Ann", "Lee", 1, "France"), (2, "Bo", None, 1, None), (3, "Cy", "Orr", 0, "Peru")],
                          "customer_id long, first_name string, last_name string, support_rep_id long, country string"),
        "invoices": make([(10, 1, Decimal("1.25")), (11, 1, None), (12, 2, Decimal("2.50")), (13, 3, Decimal("9.00"))],
                         "invoice_id long, customer_id long, total decimal(12,2)"),
        "invoice_items": make([(1, 10, 1), (2, 10, 1), (3, 11, 2), (4, 12, 3), (5, 10, 3), (6, 13, 1)],
                              "invoice_line_id long, invoice_id long, track_id long"),
    }


def found(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_catalogue_keeps_unnamed_parts(db):
    assert found(media.media_tracklist(db)) == {("Ash", "First", "One"), ("Ash", "First", "Two"), (None, None, None)}
    assert found(media.media_invoice_lines(db)) == {
        (1, "One", "Ash"), (2, "One", "Ash"), (3, "Two", "Ash"), (4, None, None), (5, None, None), (6, "One", "Ash")}


def test_supervisors(db):
    assert found(media.media_supervisors(db)) == {(0, "Ida", "Root", None, None), (1, "Max", "Help", "Ida", "Root")}


def test_agents_and_their_invoices(db):
    assert found(media.media_agent_sales(db)) == {(1, "Max", "Help", Decimal("3.75"))}
    assert found(media.media_agent_invoices(db)) == {(i, "Max", "Help") for i in (10, 11, 12)}
    assert found(media.media_invoice_details(db)) == {
        (10, "Ann", "Lee", "France", Decimal("1.25"), "Max", "Help"), (11, "Ann", "Lee", "France", None, "Max", "Help"),
        (12, "Bo", None, None, Decimal("2.50"), "Max", "Help")}


def test_an_invoice_keeps_its_own_billing_country(db, spark):
    invoices = spark.createDataFrame([(10, 1, "Spain", None)],
                                     "invoice_id long, customer_id long, billing_country string, total decimal(12,2)")
    assert [r.billing_country for r in media.media_invoice_details(db | {"invoices": invoices}).collect()] == ["Spain"]


def test_top_fans_keep_ties_and_the_unnamed_artist(db):
    assert found(media.media_top_fans(db)) == {
        (1, "Ann", "Lee", "Ash", 3), (1, "Ann", "Lee", None, 1), (2, "Bo", None, None, 1)}


def test_complete_albums_span_invoices(db):
    assert found(media.media_complete_albums(db)) == {
        (1, "Ann", "Lee", 1, "First", 2), (1, "Ann", "Lee", 2, None, 1), (2, "Bo", None, 2, None, 1)}


def test_only_complete_albums_are_joined_to_their_titles(db, spark):
    # Track 1 comes twice, track 4 has no album, the second track of album 3 has no id, and album 2 has two titles.
    odd = db | {
        "tracks": db["tracks"].union(spark.createDataFrame(
            [(1, "One", 1), (4, "Four", None), (5, "Five", 3), (None, "Six", 3)], db["tracks"].schema)),
        "albums": db["albums"].union(spark.createDataFrame([(2, "Second", 2), (3, "Third", 1)], db["albums"].schema)),
        "invoice_items": db["invoice_items"].union(spark.createDataFrame(
            [(7, 13, 4), (8, 13, 5), (9, 13, None), (10, None, 3)], db["invoice_items"].schema))}
    complete = media.media_complete_albums(odd)
    assert found(complete) == {
        (1, "Ann", "Lee", 1, "First", 2), (1, "Ann", "Lee", 2, None, 1), (1, "Ann", "Lee", 2, "Second", 1),
        (2, "Bo", None, 2, None, 1), (2, "Bo", None, 2, "Second", 1)}
    assert "track_id" not in complete._jdf.queryExecution().optimizedPlan().toString()
