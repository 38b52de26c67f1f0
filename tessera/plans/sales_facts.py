"""One clean, wide row per sold item line, the base table of shop reports.

Reads the shop tables described in ``tessera.plans.shop``.  Of rows that share a key, the
first one counts, sorted ascending by all columns with nulls last, so a rerun picks the
same rows whatever order they arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.values import parse_decimal, parse_minute_timestamp, revenue
from tessera.session import scratch_path
from tessera.sources.sinks import write_table
from tessera.sources.tables import Tables


def first_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the smallest, by all columns in table order, nulls last.

    A single aggregation, combined before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*(e for c in rest for e in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))))
    return df.groupBy(*keys).agg(F.min(order).alias("_first")).select(
        *(c if c in keys else F.col("_first")[c].alias(c) for c in df.columns)
    )


def sales_line_facts(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Item lines whose order is known, with order, customer, product and mean review score."""
    lines = first_per_key(items, ["order_id", "order_item_id"])
    order = first_per_key(orders, ["order_id"]).select(
        "order_id", "customer_trx_id", "order_status", parse_minute_timestamp("order_purchase_timestamp").alias("purchase_ts")
    )
    customer = first_per_key(customers, ["customer_trx_id"]).select("customer_trx_id", "customer_country")
    product = first_per_key(products, ["product_id"]).select("product_id", "product_category_name")
    scores = reviews.distinct().groupBy("order_id").agg(F.avg(parse_decimal("review_score")).alias("avg_review_score"))
    # Customers and scores join the orders, which are fewer than the lines.
    order = order.join(customer, "customer_trx_id", "left").join(scores, "order_id", "left")
    return lines.join(order, "order_id").join(product, "product_id", "left").select(
        "order_id", "order_item_id", "product_id", "product_category_name", "seller_id", "customer_trx_id",
        "customer_country", "order_status", "purchase_ts", "price", "freight_value",
        revenue().cast("decimal(19,2)").alias("line_total"), "avg_review_score",
    )


def lines_without_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item lines, as stored, whose order is missing."""
    return items.join(orders.select("order_id").distinct(), "order_id", "left_anti").select(*items.columns)


def write_sales_line_facts(tables: Tables, facts_path: str, quarantine_path: str) -> None:
    """Write the facts and the lines without an order, replacing earlier output."""
    t = tables
    write_table(lines_without_order(t.order_items, t.shop_orders), quarantine_path)
    write_table(sales_line_facts(t.order_items, t.shop_orders, t.shop_customers, t.products, t.order_reviews), facts_path)


def sales_line_facts_job(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "sales-line-facts")
    write_sales_line_facts(Tables(spark, root), f"{run}/facts", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/facts")
