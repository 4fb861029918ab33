"""Retail reports on a few made-up lines, with results worked out by hand.

The lines hold a repeated sale, a header inside the data, malformed ids and
words in place of numbers; one order has two account rows.
"""

from __future__ import annotations

import glob
from decimal import Decimal

import pytest

from storelens.plans import retail
from storelens.sources.retail import write_monthly_table

LINES = ("order_id string, product string, quantity_ordered string, price_each string, order_date string, "
         "purchase_address string, sales_month int")
HOME = "1 Main St, New York, NY 10001"


def line(order: str | None, product: str | None, quantity: str | None, price: str | None, address: str | None, month: int = 1):
    return order, product, quantity, price, "01/19/19 08:46", address, month


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([
        line("176558", "Cable", "3", "10.00", HOME), line("176558", "Cable", "3", "10.00", HOME),
        line("176559", "Monitor", "1", "100", HOME), line("176560", "Cable", "x", "10.00", "2 Oak St, Austin, TX 73301"),
        line("176561", "Wire", "4", "5.00", "3 Elm St, ny 1"), line("17656", "Sticker", "5", "1.00", HOME),
        line("Order ID", "Product", "Quantity Ordered", "Price Each", "Purchase Address"), line(None, None, None, None, None),
        line("bad", "Cable", "2", "10.00", "5 Elm St, BROOKHAVEN", 2), line("bad", "Cable", "y", "10.00", "Brookhaven", 2),
        line("176600", "Lamp", "1", "7.00", "Austin", 2), line("176601", "Lamp", "1", "7.00", None, 2),
        line("bad", "27in monitor", "2", "90.00", HOME, 3), line("176700", "MONITOR arm", "q", "9.00", HOME, 3),
        line("176701", "Lamp", "1", "7.00", HOME, 3)], LINES)


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame([("176558", 7), ("176558", 7), ("176559", 8), ("176600", 9), ("176600", 9)],
                                 "order_id string, acctnum long")


def found(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_reports_on_valid_lines(lines):
    assert found(retail.retail_product_revenue(lines)) == {
        ("Cable", Decimal("60.00")), ("Monitor", Decimal("100.00")), ("Wire", Decimal("20.00"))}
    assert found(retail.retail_sales_at_address(lines)) == {("Cable", 6, Decimal("60.00")), ("Monitor", 1, Decimal("100.00"))}
    assert found(retail.retail_busy_locations(lines)) == {(HOME, 3)}
    assert found(retail.retail_busy_locations(lines, min_orders=1)) == {(HOME, 3), ("3 Elm St, ny 1", 1)}


def test_reports_on_all_lines(lines):
    assert found(retail.retail_cheapest_products(lines)) == {("Sticker", Decimal("1.00"))}
    assert found(retail.retail_top_product(lines)) == {("Monitor", Decimal("100.00"))}
    assert found(retail.retail_city_units(lines)) == {("Cable", 2)}
    assert found(retail.retail_product_family_units(lines)) == {("27in monitor", 2), ("MONITOR arm", None)}


def test_reports_by_account(lines, accounts):
    assert [r.acctnum for r in retail.retail_ordering_accounts(lines, accounts).collect()] == [9, 9]
    # Four joined rows of 30.00 and one of 20.00 without an account.
    assert found(retail.retail_bulk_buyers(lines, accounts)) == {(1, 28.0)}
    assert found(retail.retail_spend_per_account(lines, accounts)) == {(44.0,)}
    assert found(retail.retail_units_per_account(lines, accounts)) == {(2,)}


def test_no_matching_account_gives_null(lines, accounts):
    none = accounts.limit(0)
    assert found(retail.retail_spend_per_account(lines, none)) == {(None,)}
    assert found(retail.retail_units_per_account(lines, none)) == {(None,)}


def test_a_month_becomes_one_file_however_many_tasks_read_it(lines, scratch):
    write_monthly_table(lines.repartition(12), f"{scratch}/sales")
    assert len(glob.glob(f"{scratch}/sales/sales_month=*/*.parquet")) == 3
