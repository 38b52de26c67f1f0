"""What customers buy together, whether they return, and how lateness shows in reviews.

Reads the shop tables described in ``tessera.plans.shop``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.values import parse_decimal
from tessera.plans.shop import usable_orders
from tessera.sources.tables import Tables


def categories_bought_together(items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of product categories that share orders: category_a, category_b, n_orders,
    support (share of all baskets) and lift (support over what chance would give).

    An order's basket is its set of categories.  Equal baskets are counted before they
    are taken apart, so the pairs made grow with the kinds of baskets, not with orders.
    """
    known = products.where(F.col("product_category_name").isNotNull()).select("product_id", "product_category_name")
    baskets = (
        items.select("order_id", "product_id").join(known, "product_id")
        .groupBy("order_id").agg(F.array_sort(F.collect_set("product_category_name")).alias("basket"))
        .groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    )
    total = baskets.agg(F.sum("n")).scalar()
    shares = baskets.select(F.explode("basket").alias("category"), "n").groupBy("category").agg(
        (F.sum("n") / total).alias("share")
    )
    first = baskets.select("n", "basket", F.posexplode("basket").alias("pos", "category_a"))
    pairs = first.select("n", "category_a", F.explode(F.expr("slice(basket, pos + 2, size(basket))")).alias("category_b"))
    counted = pairs.groupBy("category_a", "category_b").agg(F.sum("n").alias("n_orders"))
    support = F.col("n_orders") / total
    return (
        counted.join(shares.toDF("category_a", "share_a"), "category_a")
        .join(shares.toDF("category_b", "share_b"), "category_b")
        .select("category_a", "category_b", "n_orders", support.alias("support"),
                (support / (F.col("share_a") * F.col("share_b"))).alias("lift"))
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase who bought again, per month since.

    Columns: cohort_year, cohort_month, months_later (0 for the first month), n_customers
    and their share of the cohort.  Orders without a usable purchase time are left out.
    """
    month = F.year("purchase_ts") * 12 + F.month("purchase_ts") - 1
    # The set holds calendar months, so it stays small however often a customer buys.
    months = usable_orders(orders).groupBy("customer_trx_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_later")).agg(
        F.count(F.lit(1)).alias("n_customers")
    )
    # Everyone in a cohort bought in its first month, where the count is therefore largest.
    cohort_size = F.max("n_customers").over(Window.partitionBy("cohort"))
    return counts.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        "months_later", "n_customers", (F.col("n_customers") / cohort_size).alias("share"),
    )


def late_delivery_review_scores(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review score by the days between shipping limit and handing to the carrier.

    An order counts with its latest line: its last carrier date minus its first shipping
    limit (calendar dates).  Columns: delay_days (negative is early), n_orders with a
    numeric score, avg_review_score over all their numeric scores.
    """
    limits = items.groupBy("order_id").agg(F.min(F.to_date("shipping_limit_date")).alias("limit"))
    handed = orders.groupBy("order_id").agg(F.max(F.to_date("order_delivered_carrier_date")).alias("handed"))
    score = parse_decimal("review_score")
    scores = reviews.groupBy("order_id").agg(F.sum(score).alias("total"), F.count(score).alias("n")).where("n > 0")
    delayed = limits.join(handed.where("handed is not null"), "order_id").join(scores, "order_id")
    return delayed.groupBy(F.datediff("handed", "limit").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("n_orders"), (F.sum("total") / F.sum("n")).alias("avg_review_score")
    ).where("delay_days is not null")


def categories_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return categories_bought_together(t.order_items, t.products)


def customer_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohort_retention(Tables(spark, root).shop_orders)


def late_delivery_review_scores_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return late_delivery_review_scores(t.order_items, t.shop_orders, t.order_reviews)
