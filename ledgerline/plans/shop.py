"""Shop jobs: read the raw tables from a folder and run one report.

Each job takes the Spark session and the folder holding the raw Parquet
tables, plus the report's parameters, and returns a lazy DataFrame.  Jobs
that must leave a table behind write it to ``out_dir`` (by default a fresh
folder under the cluster's shared checkpoint folder) and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.clock import resolve_as_of
from ledgerline.operators import shop as ops
from ledgerline.operators.tables import clustered
from ledgerline.sources.storage import join_path, run_dir, write_once
from ledgerline.sources.tables import read_table, read_tables, table_path


def revenue_by_category(
    spark: SparkSession, source_dir: str, status: str = "Completed"
) -> DataFrame:
    orders, items, products = read_tables(spark, source_dir, "shop_orders", "order_items", "products")
    return ops.revenue_by_category(orders, items, products, status)


def first_order_per_member(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.first_order_per_member(read_table(spark, source_dir, "shop_orders"))


def spend_per_member(
    spark: SparkSession, source_dir: str, status: str = "Completed"
) -> DataFrame:
    orders, items, products = read_tables(spark, source_dir, "shop_orders", "order_items", "products")
    return ops.spend_per_member(orders, items, products, status)


def big_spenders(
    spark: SparkSession, source_dir: str, amount: float | int = 25000000
) -> DataFrame:
    orders, items, products = read_tables(spark, source_dir, "shop_orders", "order_items", "products")
    return ops.big_spenders(orders, items, products, amount)


def city_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    members, orders, items, products = read_tables(
        spark, source_dir, "members", "shop_orders", "order_items", "products"
    )
    return ops.city_summary(members, orders, items, products)


def repeat_buyers(spark: SparkSession, source_dir: str, n: int = 2) -> DataFrame:
    return ops.repeat_buyers(read_table(spark, source_dir, "shop_orders"), n)


def multi_category_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    items, products = read_tables(spark, source_dir, "order_items", "products")
    return ops.multi_category_orders(items, products)


def monthly_revenue(
    spark: SparkSession,
    source_dir: str,
    start: str = "2024-01-01 00:00:00",
    end: str = "2025-01-01 00:00:00",
) -> DataFrame:
    orders, items = read_tables(spark, source_dir, "shop_orders", "order_items")
    return ops.monthly_revenue(orders, items, start, end)


def order_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.order_extremes(read_table(spark, source_dir, "shop_orders"))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.order_totals(read_table(spark, source_dir, "shop_orders"))


def large_orders_after(
    spark: SparkSession, source_dir: str, amount: float | int = 400000, after: str = "2025-01-31"
) -> DataFrame:
    return ops.large_orders_after(read_table(spark, source_dir, "shop_orders"), amount, after)


def products_with_prefix(spark: SparkSession, source_dir: str, prefix: str = "laptop") -> DataFrame:
    return ops.products_with_prefix(read_table(spark, source_dir, "products"), prefix)


def products_with_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.products_with_category(read_table(spark, source_dir, "products"))


def products_category_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.products_category_lookup(read_table(spark, source_dir, "products"))


def shipped_order_lines(spark: SparkSession, source_dir: str, status: str = "Shipped") -> DataFrame:
    orders, items = read_tables(spark, source_dir, "shop_orders", "order_items")
    return ops.shipped_order_lines(orders, items, status)


def ordered_inactive_products(spark: SparkSession, source_dir: str) -> DataFrame:
    items, products = read_tables(spark, source_dir, "order_items", "products")
    return ops.ordered_inactive_products(items, products)


def orders_with_expensive_item(
    spark: SparkSession, source_dir: str, price: float | int = 1000000
) -> DataFrame:
    orders, items = read_tables(spark, source_dir, "shop_orders", "order_items")
    return ops.orders_with_expensive_item(orders, items, price)


def quantity_in_expensive_orders(
    spark: SparkSession, source_dir: str, price: float | int = 1000000
) -> DataFrame:
    orders, items = read_tables(spark, source_dir, "shop_orders", "order_items")
    return ops.quantity_in_expensive_orders(orders, items, price)


def orders_by_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.orders_by_amount(read_table(spark, source_dir, "shop_orders"))


def newest_in_stock(
    spark: SparkSession, source_dir: str, category: str = "Electronics", k: int = 10
) -> DataFrame:
    return ops.newest_in_stock(read_table(spark, source_dir, "products"), category, k)


def cheapest_in_category(
    spark: SparkSession, source_dir: str, category: str = "Books", k: int = 20
) -> DataFrame:
    return ops.cheapest_in_category(read_table(spark, source_dir, "products"), category, k)


def best_sellers(
    spark: SparkSession,
    source_dir: str,
    as_of: str | dt.datetime | None = None,
    days: int = 30,
    k: int = 5,
) -> DataFrame:
    orders, items, products = read_tables(spark, source_dir, "shop_orders", "order_items", "products")
    clock = resolve_as_of(as_of, orders, "order_date")
    return ops.best_sellers(orders, items, products, clock, days, k)


def delete_orders(
    spark: SparkSession,
    source_dir: str,
    order_ids: Sequence[int] = (1, 2, 3),
    out_dir: str | None = None,
) -> DataFrame:
    """Write the orders left after deleting ``order_ids`` as a new table."""
    out = run_dir(spark, out_dir, "delete_orders", [table_path(source_dir, "shop_orders")], *order_ids)
    remaining = ops.delete_orders(read_table(spark, source_dir, "shop_orders"), order_ids)
    target = join_path(out, "shop_orders")
    write_once(remaining, target)
    return spark.read.parquet(target)


def cluster_orders_by_status_date(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the orders clustered by status, then newest date."""
    out = run_dir(spark, out_dir, "cluster_orders", [table_path(source_dir, "shop_orders")])
    target = join_path(out, "shop_orders_by_status_date")
    write_once(clustered(read_table(spark, source_dir, "shop_orders"), ["status", F.desc("order_date")]), target)
    return spark.read.parquet(target)


# Reference SQL (DuckDB, over the raw tables as views of the same names) of
# each report above with its default parameters.  Text compares ignoring case
# and accents as lower(strip_accents(...)).  The tests run both and compare.

REVENUE_BY_CATEGORY_SQL = """
SELECT p.category,
       CAST(SUM(i.quantity * p.price) AS DECIMAL(38,2)) AS total_revenue
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id
WHERE lower(strip_accents(o.status)) = 'completed'
GROUP BY p.category
"""

FIRST_ORDER_PER_MEMBER_SQL = """
SELECT member_id, MIN(order_id) AS first_order_id FROM shop_orders GROUP BY member_id
"""

SPEND_PER_MEMBER_SQL = """
SELECT o.member_id, CAST(SUM(i.quantity * p.price) AS DECIMAL(38,2)) AS total_spent
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id
WHERE lower(strip_accents(o.status)) = 'completed'
GROUP BY o.member_id
"""

BIG_SPENDERS_SQL = f"""
SELECT member_id, total_spent FROM ({SPEND_PER_MEMBER_SQL}) s WHERE total_spent > 25000000
"""

CITY_SUMMARY_SQL = """
WITH cities AS (SELECT DISTINCT city FROM members),
counts AS (
  SELECT m.city, COUNT(DISTINCT o.order_id) AS n
  FROM members m JOIN shop_orders o ON o.member_id = m.member_id
  GROUP BY m.city),
revenue AS (
  SELECT m.city, SUM(i.quantity * p.price) AS r
  FROM members m
  JOIN shop_orders o ON o.member_id = m.member_id
  JOIN order_items i ON i.order_id = o.order_id
  JOIN products p ON p.product_id = i.product_id
  WHERE lower(strip_accents(o.status)) = 'completed'
  GROUP BY m.city)
SELECT c.city,
       CAST(COALESCE(counts.n, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(revenue.r, 0) AS DECIMAL(38,2)) AS total_revenue
FROM cities c
LEFT JOIN counts ON counts.city IS NOT DISTINCT FROM c.city
LEFT JOIN revenue ON revenue.city IS NOT DISTINCT FROM c.city
"""

REPEAT_BUYERS_SQL = """
SELECT member_id, COUNT(*) AS completed_orders
FROM shop_orders
WHERE lower(strip_accents(status)) = 'completed'
GROUP BY member_id
HAVING COUNT(*) >= 2
"""

MULTI_CATEGORY_ORDERS_SQL = """
SELECT i.order_id
FROM order_items i JOIN products p ON p.product_id = i.product_id
GROUP BY i.order_id
HAVING COUNT(DISTINCT p.category) > 1
"""

MONTHLY_REVENUE_SQL = """
SELECT strftime(o.order_date, '%Y-%m') AS month,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS revenue
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
WHERE lower(strip_accents(o.status)) = 'shipped'
  AND o.order_date >= TIMESTAMP '2024-01-01 00:00:00'
  AND o.order_date < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1
ORDER BY 1
"""

ORDER_EXTREMES_SQL = """
SELECT MAX(total_amount) AS max_order, MIN(total_amount) AS min_order FROM shop_orders
"""

# The mean is rounded half up in exact integer arithmetic on cents.
ORDER_TOTALS_SQL = """
WITH s AS (
  SELECT COUNT(*) AS total_orders, SUM(total_amount) AS total_sales,
         CAST(SUM(total_amount) * 100 AS HUGEINT) AS cents, COUNT(total_amount) AS n
  FROM shop_orders)
SELECT total_orders,
       CAST(total_sales AS DECIMAL(38,2)) AS total_sales,
       CASE WHEN n > 0 THEN CAST(
         CAST(sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)) AS DECIMAL(38,0))
         * CAST('0.000001' AS DECIMAL(7,6)) AS DECIMAL(19,6)) END AS avg_order_value
FROM s
"""

LARGE_ORDERS_AFTER_SQL = """
SELECT * FROM shop_orders
WHERE total_amount > 400000 AND order_date > TIMESTAMP '2025-01-31 00:00:00'
"""

PRODUCTS_WITH_PREFIX_SQL = """
SELECT * FROM products WHERE starts_with(lower(strip_accents(name)), 'laptop')
"""

PRODUCTS_WITH_CATEGORY_SQL = """
SELECT product_id, name, category FROM products WHERE category IS NOT NULL
"""

PRODUCTS_CATEGORY_LOOKUP_SQL = """
SELECT product_id, name, category FROM products
"""

SHIPPED_ORDER_LINES_SQL = """
SELECT o.order_id, o.order_date, o.status, i.product_id, i.quantity
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
WHERE lower(strip_accents(o.status)) = 'shipped'
ORDER BY o.order_date DESC
"""

ORDERED_INACTIVE_PRODUCTS_SQL = """
SELECT product_id, name FROM products p
WHERE is_active = 0
  AND EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id)
"""

ORDERS_WITH_EXPENSIVE_ITEM_SQL = """
SELECT order_id FROM shop_orders o
WHERE EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id AND i.unit_price > 1000000)
"""

QUANTITY_IN_EXPENSIVE_ORDERS_SQL = f"""
SELECT CAST(SUM(quantity) AS BIGINT) AS total_quantity FROM order_items
WHERE order_id IN ({ORDERS_WITH_EXPENSIVE_ITEM_SQL})
"""

ORDERS_BY_AMOUNT_SQL = """
SELECT * FROM shop_orders ORDER BY total_amount DESC NULLS LAST, order_id ASC
"""

NEWEST_IN_STOCK_SQL = """
SELECT product_id, name, price, stock_quantity, created_at FROM products
WHERE lower(strip_accents(category)) = 'electronics' AND stock_quantity > 0
ORDER BY created_at DESC NULLS LAST, product_id DESC
LIMIT 10
"""

CHEAPEST_IN_CATEGORY_SQL = """
SELECT product_id, name, price FROM products
WHERE lower(strip_accents(category)) = 'books'
ORDER BY price ASC NULLS FIRST, product_id ASC
LIMIT 20
"""

# Without an explicit clock the report runs as of the newest order.
BEST_SELLERS_SQL = """
WITH clock AS (SELECT MAX(order_date) AS as_of FROM shop_orders)
SELECT p.product_id, p.name, CAST(SUM(i.quantity) AS BIGINT) AS total_sold
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id
CROSS JOIN clock
WHERE lower(strip_accents(o.status)) = 'shipped'
  AND o.order_date >= clock.as_of - INTERVAL 30 DAY
GROUP BY p.product_id, p.name
ORDER BY total_sold DESC NULLS LAST, p.product_id ASC
LIMIT 5
"""

DELETE_ORDERS_SQL = """
SELECT * FROM shop_orders WHERE NOT COALESCE(order_id IN (1, 2, 3), FALSE)
"""

CLUSTER_ORDERS_BY_STATUS_DATE_SQL = """
SELECT * FROM shop_orders
"""
