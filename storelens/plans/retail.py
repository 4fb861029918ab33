"""Reports over the monthly retail sales lines.

``lines`` is the raw text table; the typed view and the id rule come from
:mod:`storelens.sources.retail`. Some reports keep only valid ids and some use
every line of a month, as each report states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.metrics import ratio
from storelens.functions.text import contains_ignore_case
from storelens.sources.retail import clean_lines, typed_lines

REVENUE = "decimal(23,2)"


def _month(df: DataFrame, month: int) -> DataFrame:
    return df.where(F.col("sales_month") == month)


def _line_amount():
    return F.col("quantity") * F.col("price")


def retail_order_count(lines: DataFrame, month: int = 1) -> DataFrame:
    """Number of valid lines of one month."""
    return _month(clean_lines(lines), month).agg(F.count("*").alias("order_count"))


def retail_product_order_count(lines: DataFrame, product: str = "Braided Charge Cable",
                               month: int = 1) -> DataFrame:
    """Valid lines of one product in one month."""
    return (_month(clean_lines(lines), month).where(F.col("product") == product)
            .agg(F.count("*").alias("order_count")))


def retail_ordering_accounts(lines: DataFrame, accounts: DataFrame, month: int = 2) -> DataFrame:
    """Account of each valid line; lines without an account drop out, repeats are kept."""
    return _month(clean_lines(lines), month).join(accounts, "order_id").select("acctnum")


def retail_cheapest_products(lines: DataFrame, month: int = 1) -> DataFrame:
    """Distinct (product, price) pairs at the month's lowest price, over all lines."""
    typed = _month(typed_lines(lines), month)
    lowest = typed.select(F.min("price")).scalar()
    return typed.where(F.col("price") == lowest).select("product", "price").distinct()


def retail_product_revenue(lines: DataFrame, month: int = 1) -> DataFrame:
    """Revenue per product over valid lines: sum of quantity times price."""
    return (_month(clean_lines(lines), month).groupBy("product")
            .agg(F.sum(_line_amount()).cast(REVENUE).alias("total_revenue")))


def busiest_address(lines: DataFrame, month: int = 1):
    """Scalar subquery: the month's most frequent address among valid lines (ties: smallest)."""
    counts = (_month(clean_lines(lines), month).where(F.col("location").isNotNull())
              .groupBy("location").agg(F.count("*").alias("n")))
    return counts.agg(F.min_by("location", F.struct(-F.col("n"), F.col("location")))).scalar()


def retail_sales_at_address(lines: DataFrame, location=None, month: int = 1) -> DataFrame:
    """Units and revenue per product at one exact address (default: the busiest one)."""
    where = busiest_address(lines, month) if location is None else F.lit(location)
    return (_month(clean_lines(lines), month).where(F.col("location") == where)
            .groupBy("product")
            .agg(F.sum("quantity").alias("total_quantity"),
                 F.sum(_line_amount()).cast(REVENUE).alias("total_revenue")))


def retail_bulk_buyers(lines: DataFrame, accounts: DataFrame, over: int = 2, month: int = 1) -> DataFrame:
    """Distinct accounts and mean line amount of valid lines above a quantity.

    Lines without an account still enter the mean; a line matching two
    account rows counts twice.
    """
    bulk = _month(clean_lines(lines), month).where(F.col("quantity") > over)
    return bulk.join(accounts, "order_id", "left").agg(
        F.count_distinct("acctnum").alias("cust_count"),
        ratio(F.sum(_line_amount()), F.count(_line_amount())).alias("avg_amount"))


def retail_city_units(lines: DataFrame, city: str = "Brookhaven", month: int = 2) -> DataFrame:
    """Units per product sold to addresses containing ``city`` (any case), all lines."""
    return (_month(typed_lines(lines), month).where(contains_ignore_case("location", city))
            .groupBy("product").agg(F.sum("quantity").alias("total_units")))


def retail_busy_locations(lines: DataFrame, pattern: str = " NY ", min_orders: int = 3,
                          month: int = 1) -> DataFrame:
    """Addresses containing ``pattern`` (any case) with at least ``min_orders`` valid lines."""
    return (_month(clean_lines(lines), month).where(contains_ignore_case("location", pattern))
            .groupBy("location").agg(F.count("*").alias("total_orders"))
            .where(F.col("total_orders") >= min_orders))


def retail_product_family_units(lines: DataFrame, word: str = "Monitor", month: int = 3) -> DataFrame:
    """Units per product whose name contains ``word`` (any case), all lines."""
    return (_month(typed_lines(lines), month).where(contains_ignore_case("product", word))
            .groupBy("product").agg(F.sum("quantity").alias("total_units")))


def _with_accounts(lines: DataFrame, accounts: DataFrame, month: int) -> DataFrame:
    return _month(clean_lines(lines), month).join(accounts, "order_id")


def retail_spend_per_account(lines: DataFrame, accounts: DataFrame, month: int = 1,
                             distinct_accounts: bool = False) -> DataFrame:
    """Revenue divided by joined lines (or by distinct accounts with ``distinct_accounts``)."""
    den = F.count_distinct("acctnum") if distinct_accounts else F.count("*")
    return _with_accounts(lines, accounts, month).agg(
        ratio(F.sum(_line_amount()), den).alias("avg_amount_spent"))


def retail_units_per_account(lines: DataFrame, accounts: DataFrame, month: int = 1,
                             distinct_accounts: bool = False) -> DataFrame:
    """Units integer-divided by joined lines (or distinct accounts), truncated toward zero."""
    den = F.count_distinct("acctnum") if distinct_accounts else F.count("*")
    totals = _with_accounts(lines, accounts, month).agg(F.sum("quantity").alias("q"), den.alias("n"))
    return totals.select(F.expr("q div nullif(n, 0)").cast("bigint").alias("avg_quantity_purchased"))


def retail_top_product(lines: DataFrame, k: int = 1, month: int = 1) -> DataFrame:
    """The ``k`` highest-revenue products over all lines; ties go to the smallest name."""
    return (_month(typed_lines(lines), month).groupBy("product")
            .agg(F.sum(_line_amount()).cast(REVENUE).alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("product"))
            .limit(k))


_VALID = """
WITH l AS (
  SELECT order_id, product, TRY_CAST(quantity_ordered AS INTEGER) AS quantity,
         TRY_CAST(price_each AS DECIMAL(12,2)) AS price, purchase_address AS location, sales_month
  FROM retail_lines
),
v AS (SELECT * FROM l WHERE length(order_id) = 6)
"""

RETAIL_ORDER_COUNT_SQL = _VALID + "SELECT COUNT(*) AS order_count FROM v WHERE sales_month = 1"
RETAIL_PRODUCT_ORDER_COUNT_SQL = _VALID + (
    "SELECT COUNT(*) AS order_count FROM v WHERE sales_month = 1 AND product = 'Braided Charge Cable'")
RETAIL_ORDERING_ACCOUNTS_SQL = _VALID + (
    "SELECT a.acctnum FROM v JOIN retail_accounts a ON a.order_id = v.order_id WHERE v.sales_month = 2")
RETAIL_CHEAPEST_PRODUCTS_SQL = _VALID + """
SELECT DISTINCT product, price FROM l
WHERE sales_month = 1 AND price = (SELECT MIN(price) FROM l WHERE sales_month = 1)
"""
RETAIL_PRODUCT_REVENUE_SQL = _VALID + """
SELECT product, CAST(SUM(quantity * price) AS DECIMAL(23,2)) AS total_revenue
FROM v WHERE sales_month = 1 GROUP BY product
"""
RETAIL_SALES_AT_ADDRESS_SQL = _VALID + """
, top AS (
  SELECT location FROM v WHERE sales_month = 1 AND location IS NOT NULL
  GROUP BY location ORDER BY COUNT(*) DESC, location LIMIT 1
)
SELECT product, SUM(quantity) AS total_quantity, CAST(SUM(quantity * price) AS DECIMAL(23,2)) AS total_revenue
FROM v WHERE sales_month = 1 AND location = (SELECT location FROM top)
GROUP BY product
"""
RETAIL_BULK_BUYERS_SQL = _VALID + """
SELECT COUNT(DISTINCT a.acctnum) AS cust_count, AVG(CAST(v.quantity * v.price AS DOUBLE)) AS avg_amount
FROM v LEFT JOIN retail_accounts a ON a.order_id = v.order_id
WHERE v.sales_month = 1 AND v.quantity > 2
"""
RETAIL_CITY_UNITS_SQL = _VALID + """
SELECT product, SUM(quantity) AS total_units FROM l
WHERE sales_month = 2 AND location ILIKE '%Brookhaven%' GROUP BY product
"""
RETAIL_BUSY_LOCATIONS_SQL = _VALID + """
SELECT location, COUNT(*) AS total_orders FROM v
WHERE sales_month = 1 AND location ILIKE '% NY %' GROUP BY location HAVING COUNT(*) >= 3
"""
RETAIL_PRODUCT_FAMILY_UNITS_SQL = _VALID + """
SELECT product, SUM(quantity) AS total_units FROM l
WHERE sales_month = 3 AND product ILIKE '%Monitor%' GROUP BY product
"""
RETAIL_SPEND_PER_ACCOUNT_SQL = _VALID + """
SELECT CAST(SUM(v.quantity * v.price) AS DOUBLE) / NULLIF(COUNT(*), 0) AS avg_amount_spent
FROM v JOIN retail_accounts a ON a.order_id = v.order_id WHERE v.sales_month = 1
"""
RETAIL_UNITS_PER_ACCOUNT_SQL = _VALID + """
SELECT CAST(TRUNC(SUM(v.quantity) / NULLIF(COUNT(*), 0)) AS BIGINT) AS avg_quantity_purchased
FROM v JOIN retail_accounts a ON a.order_id = v.order_id WHERE v.sales_month = 1
"""
RETAIL_TOP_PRODUCT_SQL = _VALID + """
SELECT product, CAST(SUM(quantity * price) AS DECIMAL(23,2)) AS revenue FROM l
WHERE sales_month = 1 GROUP BY product ORDER BY revenue DESC NULLS LAST, product LIMIT 1
"""
RETAIL_MONTHLY_LOAD_SQL = """
SELECT order_id, product, TRY_CAST(quantity_ordered AS INTEGER) AS quantity,
       TRY_CAST(price_each AS DECIMAL(12,2)) AS price,
       TRY_STRPTIME(order_date, '%m/%d/%y %H:%M') AS order_ts,
       purchase_address AS location, sales_month
FROM retail_lines WHERE length(order_id) = 6
"""


def retail_product_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of products that orders hold together, with their lift over chance.

    ``lines`` are the text lines of all months; those without a six-character
    order id or a product are left out. An order's products are gathered as a
    set, which the number of products bounds, however many lines it has.
    """
    valid = lines.where((F.length("order_id") == 6) & (F.col("product") != ""))
    baskets = valid.groupBy("order_id").agg(F.array_sort(F.collect_set("product")).alias("products"))
    # Each product is also paired with itself, which counts its orders.
    partners = F.transform("products", lambda a, i: F.transform(
        F.slice("products", i + 1, F.size("products")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    pairs = (baskets.select(F.inline(F.flatten(partners)))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders")))
    alone = F.when(F.col("product_a") == F.col("product_b"), F.col("orders"))
    total = valid.select(F.count_distinct("order_id").cast("double")).scalar()
    return (
        pairs.withColumn("_a", F.max(alone).over(Window.partitionBy("product_a")))
        .withColumn("_b", F.max(alone).over(Window.partitionBy("product_b")))
        .where("product_a <> product_b")
        .select("product_a", "product_b", "orders",
                (F.col("orders") * total / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"))
    )


RETAIL_PRODUCT_PAIRS_SQL = """
WITH v AS (SELECT DISTINCT order_id, product FROM retail_lines WHERE length(order_id) = 6 AND product <> ''),
n AS (SELECT product, COUNT(*) AS n FROM v GROUP BY product),
p AS (
  SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS orders
  FROM v a JOIN v b ON a.order_id = b.order_id AND a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, orders,
       orders * (SELECT COUNT(DISTINCT order_id) FROM v)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM p JOIN n a ON a.product = product_a JOIN n b ON b.product = product_b
"""
