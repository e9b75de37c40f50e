"""Shop reports over order headers, order lines and the product catalogue.

Every function takes DataFrames and returns a lazy DataFrame.  Line values
are ``quantity × price`` in exact decimals; status filters compare ignoring
case and accents but not spaces.

Scale notes.  Order lines are the large table.  Reports priced at the
product's *current* price first add up quantities per product (a partial,
map-side aggregate that also absorbs the one product that sells in a
large share of lines) and only then join the catalogue, so the catalogue
join sees one row per product instead of one per line.  Joins carry no
broadcast hints: adaptive execution broadcasts a side only when its measured
size is under the threshold and otherwise keeps a sort-merge join, splitting
skewed partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.clock import instant
from ledgerline.functions.text import folded_equals, folded_startswith
from ledgerline.operators.tables import delete_where

MONEY = "decimal(38,2)"


def _orders_with_status(orders: DataFrame, status: str) -> DataFrame:
    return orders.where(folded_equals("status", status))


def _counted_lines(orders: DataFrame, items: DataFrame, status: str) -> DataFrame:
    """Lines of existing orders whose status matches, with the order's member."""
    heads = _orders_with_status(orders, status).select("order_id", "member_id")
    return items.join(heads, "order_id")


def _priced(quantities: DataFrame, products: DataFrame) -> DataFrame:
    """Join summed quantities per product to the catalogue and price them."""
    return quantities.join(
        products.select("product_id", "category", "price"), "product_id"
    ).withColumn("value", F.col("qty") * F.col("price"))


def revenue_by_category(
    orders: DataFrame, items: DataFrame, products: DataFrame, status: str = "Completed"
) -> DataFrame:
    """Revenue per category over lines of orders with ``status``.

    A line is worth quantity × the product's current price; a null in either
    adds nothing.  Lines of unknown orders or products are left out.  A null
    category is one group.
    """
    lines = items.join(
        _orders_with_status(orders, status).select("order_id"), "order_id", "left_semi"
    )
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("qty"))
    return (
        _priced(per_product, products)
        .groupBy("category")
        .agg(F.sum("value").cast(MONEY).alias("total_revenue"))
    )


def _spend(orders: DataFrame, items: DataFrame, products: DataFrame, status: str) -> DataFrame:
    per_member_product = (
        _counted_lines(orders, items, status)
        .groupBy("member_id", "product_id")
        .agg(F.sum("quantity").alias("qty"))
    )
    return (
        _priced(per_member_product, products)
        .groupBy("member_id")
        .agg(F.sum("value").cast(MONEY).alias("total_spent"))
    )


def spend_per_member(
    orders: DataFrame, items: DataFrame, products: DataFrame, status: str = "Completed"
) -> DataFrame:
    """Total spent per member over completed orders at current prices."""
    return _spend(orders, items, products, status)


def big_spenders(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    amount: float | int = 25000000,
    status: str = "Completed",
) -> DataFrame:
    """Members whose completed spend is strictly above ``amount``."""
    return _spend(orders, items, products, status).where(
        F.col("total_spent") > F.lit(amount).cast(MONEY)
    )


def first_order_per_member(orders: DataFrame) -> DataFrame:
    """Each member's lowest order id, orders of every status included."""
    return orders.groupBy("member_id").agg(F.min("order_id").alias("first_order_id"))


def city_summary(
    members: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    status: str = "Completed",
) -> DataFrame:
    """Per stored city value: orders of its members and their completed revenue.

    Everything is pre-aggregated per member before meeting the members table,
    so the final join and grouping see one row per member.
    """
    order_counts = orders.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.count("order_id").alias("n_orders")
    )
    spend = _spend(orders, items, products, status)
    per_member = members.select("member_id", "city").join(
        order_counts, "member_id", "left"
    ).join(spend, "member_id", "left")
    return per_member.groupBy("city").agg(
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("total_spent"), F.lit(0)).cast(MONEY).alias("total_revenue"),
    )


def repeat_buyers(orders: DataFrame, n: int = 2, status: str = "Completed") -> DataFrame:
    """Members with at least ``n`` orders of ``status``."""
    return (
        _orders_with_status(orders, status)
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("completed_orders"))
        .where(F.col("completed_orders") >= n)
    )


def multi_category_orders(items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose lines carry more than one distinct non-null category."""
    order_products = items.select("order_id", "product_id").where(
        F.col("product_id").isNotNull()
    ).distinct()
    return (
        order_products.join(products.select("product_id", "category"), "product_id")
        .where(F.col("category").isNotNull())
        .groupBy("order_id")
        .agg(F.count_distinct("category").alias("n"))
        .where(F.col("n") > 1)
        .select("order_id")
    )


def monthly_revenue(
    orders: DataFrame,
    items: DataFrame,
    start: str | dt.datetime = "2024-01-01 00:00:00",
    end: str | dt.datetime = "2025-01-01 00:00:00",
    status: str = "Shipped",
) -> DataFrame:
    """Revenue per 'yyyy-MM' of shipped orders dated in [start, end).

    Valued at the price charged on each line; ordered by month.
    """
    heads = _orders_with_status(orders, status).where(
        (F.col("order_date") >= instant(start)) & (F.col("order_date") < instant(end))
    ).select("order_id", F.date_format("order_date", "yyyy-MM").alias("month"))
    return (
        items.join(heads, "order_id")
        .groupBy("month")
        .agg(F.sum(F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("revenue"))
        .orderBy("month")
    )


def order_extremes(orders: DataFrame) -> DataFrame:
    """One row: the largest and smallest order amount."""
    return orders.agg(
        F.max("total_amount").alias("max_order"), F.min("total_amount").alias("min_order")
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """One row: order count, summed amount and mean amount (6 decimals, half up)."""
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast(MONEY).alias("total_sales"),
        F.round(F.sum("total_amount") / F.count("total_amount"), 6)
        .cast("decimal(19,6)")
        .alias("avg_order_value"),
    )


def large_orders_after(
    orders: DataFrame, amount: float | int = 400000, after: str | dt.date = "2025-01-31"
) -> DataFrame:
    """Orders with amount and date both strictly above the given values."""
    return orders.where(
        (F.col("total_amount") > F.lit(amount))
        & (F.col("order_date") > F.lit(str(after)).cast("date").cast("timestamp_ntz"))
    )


def products_with_prefix(products: DataFrame, prefix: str = "laptop") -> DataFrame:
    """Products whose name starts with ``prefix`` ignoring case and accents."""
    return products.where(folded_startswith("name", prefix))


def products_with_category(products: DataFrame) -> DataFrame:
    """Products that have a category, with its name."""
    return products.where(F.col("category").isNotNull()).select(
        "product_id", "name", "category"
    )


def products_category_lookup(products: DataFrame) -> DataFrame:
    """Every product with its category name, null when it has none."""
    return products.select("product_id", "name", "category")


def shipped_order_lines(
    orders: DataFrame, items: DataFrame, status: str = "Shipped"
) -> DataFrame:
    """Lines of orders with ``status``, newest order first."""
    heads = _orders_with_status(orders, status).select("order_id", "order_date", "status")
    return (
        items.join(heads, "order_id")
        .select("order_id", "order_date", "status", "product_id", "quantity")
        .orderBy(F.desc("order_date"))
    )


def ordered_inactive_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Inactive products that appear on at least one order line."""
    return (
        products.where(F.col("is_active") == 0)
        .join(items.select("product_id").distinct(), "product_id", "left_semi")
        .select("product_id", "name")
    )


def _expensive_orders(orders: DataFrame, items: DataFrame, price: float | int) -> DataFrame:
    dear = items.where(F.col("unit_price") > F.lit(price)).select("order_id")
    return orders.select("order_id").join(dear, "order_id", "left_semi")


def orders_with_expensive_item(
    orders: DataFrame, items: DataFrame, price: float | int = 1000000
) -> DataFrame:
    """Existing orders with at least one line priced strictly above ``price``."""
    return _expensive_orders(orders, items, price)


def quantity_in_expensive_orders(
    orders: DataFrame, items: DataFrame, price: float | int = 1000000
) -> DataFrame:
    """One row: total quantity over every line of the expensive orders."""
    return items.join(_expensive_orders(orders, items, price), "order_id", "left_semi").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity")
    )


def orders_by_amount(orders: DataFrame) -> DataFrame:
    """All orders, largest amount first (nulls last), then by id."""
    return orders.orderBy(F.desc_nulls_last("total_amount"), F.asc("order_id"))


def newest_in_stock(
    products: DataFrame, category: str = "Electronics", k: int = 10
) -> DataFrame:
    """The newest ``k`` products in stock of a category."""
    return (
        products.where(folded_equals("category", category) & (F.col("stock_quantity") > 0))
        .orderBy(F.desc("created_at"), F.desc("product_id"))
        .limit(k)
        .select("product_id", "name", "price", "stock_quantity", "created_at")
    )


def cheapest_in_category(products: DataFrame, category: str = "Books", k: int = 20) -> DataFrame:
    """The ``k`` cheapest products of a category, unknown prices first."""
    return (
        products.where(folded_equals("category", category))
        .orderBy(F.asc_nulls_first("price"), F.asc("product_id"))
        .limit(k)
        .select("product_id", "name", "price")
    )


def best_sellers(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    as_of: dt.datetime,
    days: int = 30,
    k: int = 5,
    status: str = "Shipped",
) -> DataFrame:
    """Top ``k`` products by quantity shipped since ``as_of`` minus ``days`` × 24 h."""
    since = instant(as_of) - F.make_dt_interval(F.lit(days))
    heads = _orders_with_status(orders, status).where(F.col("order_date") >= since)
    sold = (
        items.join(heads.select("order_id"), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("total_sold"))
    )
    return (
        sold.join(products.select("product_id", "name"), "product_id")
        .orderBy(F.desc_nulls_last("total_sold"), F.asc("product_id"))
        .limit(k)
        .select("product_id", "name", "total_sold")
    )


def delete_orders(orders: DataFrame, order_ids: Sequence[int]) -> DataFrame:
    """Orders left after removing ``order_ids``; an unknown test keeps the row."""
    return delete_where(orders, F.col("order_id").isin(list(order_ids)))
