"""Shop-order analyses: orders, item lines, customers, products and review scores.

Inputs: ``shop_orders`` (order_id, customer_trx_id, order_status,
order_purchase_timestamp as text, order_delivered_carrier_date), ``shop_customers``
(customer_trx_id, customer_country, customer_city), ``order_items`` (order_id,
order_item_id, product_id, seller_id, price, freight_value, shipping_limit_date),
``products`` (product_id, product_category_name, product_weight_g) and
``order_reviews`` (review_id, order_id, review_score as text, review_creation_date).

Shared rules:

- a purchase time is usable only when the text is exactly a valid 'yyyy-MM-dd HH:mm';
- line revenue is price + freight_value and adds nothing when freight is null; sums are
  exact decimals, reported as decimal(38,2);
- "every combination counts": inner joins multiply repeated rows, as in SQL.

Scale notes: many-to-many joins are reduced to per-key partial results first (per
order, per product, per customer) and only those are joined, so a popular product or
a repeated order never expands into the cross product of its rows.  A year filter is
also pushed into the Parquet scan as a prefix test on the purchase-time text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.values import (
    DIGITS_PATTERN,
    MINUTE_TIMESTAMP_PATTERN,
    parse_decimal,
    parse_digits,
    parse_minute_timestamp,
    revenue,
)
from tessera.operators.ranking import arg_max, global_rank
from tessera.sources.sinks import write_table
from tessera.sources.tables import SHOP_TABLES, Tables, read_csv_table

MONEY = "decimal(38,2)"


# ---------------------------------------------------------------------------
# cleaning


def with_purchase_time(orders: DataFrame) -> DataFrame:
    """Add ``purchase_ts``: the parsed purchase time, null when unusable."""
    return orders.withColumn("purchase_ts", parse_minute_timestamp("order_purchase_timestamp"))


def usable_orders(orders: DataFrame) -> DataFrame:
    """Order rows whose purchase time is usable, with ``purchase_ts``."""
    return with_purchase_time(orders).where(F.col("purchase_ts").isNotNull())


def shop_orders_clean(orders: DataFrame) -> DataFrame:
    """Distinct order rows with a usable purchase time, the time parsed."""
    return usable_orders(orders).select(
        "order_id", "customer_trx_id", "order_status", "purchase_ts", "order_delivered_carrier_date"
    ).distinct()


def purchase_time_problem(text) -> F.Column:
    """Why a purchase time is unusable: 'missing' (null or empty), 'layout' (not
    'yyyy-MM-dd HH:mm') or 'impossible_time' (right layout, no such calendar time);
    null when usable."""
    t = F.col(text) if isinstance(text, str) else text
    return (
        F.when(t.isNull() | (t == ""), F.lit("missing"))
        .when(~t.rlike(MINUTE_TIMESTAMP_PATTERN), F.lit("layout"))
        .when(parse_minute_timestamp(t).isNull(), F.lit("impossible_time"))
    )


def shop_orders_quarantine(orders: DataFrame) -> DataFrame:
    """Order rows whose purchase time is unusable, as stored, with the reason."""
    reason = purchase_time_problem("order_purchase_timestamp")
    return orders.withColumn("reason", reason).where(F.col("reason").isNotNull())


def write_shop_orders_clean(orders: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean orders table and the quarantined rows, replacing earlier output."""
    write_table(shop_orders_quarantine(orders), quarantine_path, mode="overwrite")
    write_table(shop_orders_clean(orders), clean_path, mode="overwrite")


def order_reviews_clean(reviews: DataFrame, valid_range: tuple[int, int] | None = None) -> DataFrame:
    """Distinct review rows whose score is all digits (and within ``valid_range`` when
    given), the score as an int."""
    scored = reviews.withColumn("_score", parse_digits("review_score", valid_range))
    return (
        scored.where(F.col("_score").isNotNull())
        .select("review_id", "order_id", F.col("_score").alias("review_score"), "review_creation_date")
        .distinct()
    )


def score_problem(text, valid_range: tuple[int, int] | None = None) -> F.Column:
    """Why a review score is unusable: 'missing' (null), 'not_digits' or
    'out_of_range' (outside ``valid_range``, or too large for an int); null when usable."""
    t = F.col(text) if isinstance(text, str) else text
    reason = F.when(t.isNull(), F.lit("missing")).when(~t.rlike(DIGITS_PATTERN), F.lit("not_digits"))
    return reason.when(parse_digits(t, valid_range).isNull(), F.lit("out_of_range"))


def order_reviews_quarantine(reviews: DataFrame, valid_range: tuple[int, int] | None = None) -> DataFrame:
    """Review rows whose score is unusable, as stored, with the reason."""
    reason = score_problem("review_score", valid_range)
    return reviews.withColumn("reason", reason).where(F.col("reason").isNotNull())


def write_order_reviews_clean(
    reviews: DataFrame, clean_path: str, quarantine_path: str, valid_range: tuple[int, int] | None = None
) -> None:
    write_table(order_reviews_quarantine(reviews, valid_range), quarantine_path, mode="overwrite")
    write_table(order_reviews_clean(reviews, valid_range), clean_path, mode="overwrite")


# ---------------------------------------------------------------------------
# schemas and totals


def shop_table_schemas(spark: SparkSession, root: str) -> DataFrame:
    """One row per column of the five shop tables: its name, 1-based position and the
    Spark SQL type it is read with.  Only file footers are read."""
    tables = Tables(spark, root)
    rows = [
        (name, field.name, pos, field.dataType.simpleString())
        for name in SHOP_TABLES
        for pos, field in enumerate(tables.read(name).schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def csv_table_schemas(spark: SparkSession, paths: dict[str, str], sep: str = ";") -> DataFrame:
    """The same report for CSV exports with a header row: ``paths`` maps a table name
    to its file or folder; types are those Spark infers (one sampling pass per file)."""
    rows = [
        (name, field.name, pos, field.dataType.simpleString())
        for name, path in paths.items()
        for pos, field in enumerate(read_csv_table(spark, path, sep).schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def shop_totals(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """One row: order rows, distinct customers in the customer table, distinct sellers in
    the item lines.  Each count is its own one-row aggregate; the three are combined
    by a union and a final one-row aggregate."""
    zero = F.lit(None).cast("bigint")
    parts = [
        orders.agg(F.count(F.lit(1)).alias("total_orders"), zero.alias("unique_customers"), zero.alias("unique_sellers")),
        customers.agg(zero.alias("total_orders"), F.countDistinct("customer_trx_id").alias("unique_customers"),
                      zero.alias("unique_sellers")),
        items.agg(zero.alias("total_orders"), zero.alias("unique_customers"),
                  F.countDistinct("seller_id").alias("unique_sellers")),
    ]
    combined = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return combined.agg(*[F.max(c).alias(c) for c in ("total_orders", "unique_customers", "unique_sellers")])


def orders_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Matched (order row, customer row) pairs per customer country."""
    per_customer = orders.groupBy("customer_trx_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_customer.join(customers.select("customer_trx_id", "customer_country"), "customer_trx_id")
    return joined.groupBy("customer_country").agg(F.sum("n").alias("number_of_orders"))


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Order rows per purchase (year, month), unusable times dropped."""
    ts = F.col("purchase_ts")
    return usable_orders(orders).groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("num_rows")
    )


def orders_by_status_month(orders: DataFrame) -> DataFrame:
    """Distinct orders per purchase (year, month) and status."""
    ts = F.col("purchase_ts")
    return usable_orders(orders).groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "order_status").agg(
        F.countDistinct("order_id").alias("n_orders")
    )


# ---------------------------------------------------------------------------
# review scores


def review_score_mean(reviews: DataFrame, valid_range: tuple[int, int] | None = None) -> DataFrame:
    """Mean of the all-digit scores (optionally within ``valid_range``); null if none."""
    score = parse_digits("review_score", valid_range)
    if valid_range is None:  # a double holds scores of any length
        score = F.when(F.col("review_score").rlike(DIGITS_PATTERN), F.col("review_score").try_cast("double"))
    return reviews.agg(F.avg(score).alias("avg_review_score"))


def review_score_distribution(reviews: DataFrame, valid_range: tuple[int, int] | None = None) -> DataFrame:
    """Review rows per usable integer score."""
    scores = reviews.select(parse_digits("review_score", valid_range).alias("review_score"))
    return scores.where(F.col("review_score").isNotNull()).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("n_reviews")
    )


def _review_sums_per_order(reviews: DataFrame) -> DataFrame:
    """order_id, review rows, sum and count of numeric scores (trimmed decimal text)."""
    score = parse_decimal("review_score")
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("r_rows"), F.sum(score).alias("r_sum"), F.count(score).alias("r_n")
    )


def category_review_score(
    items: DataFrame, products: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Mean numeric review score per category over every (item line, order row, review
    row) combination of the same order.

    Instead of materialising the combinations, each side is reduced per order (lines
    per category, order rows, score sum and count) and the combination counts are
    multiplied, which gives the same mean.
    """
    categories = products.select("product_id", "product_category_name")
    lines = (
        items.select("order_id", "product_id").join(categories, "product_id")
        .groupBy("order_id", "product_category_name")
        .agg(F.count(F.lit(1)).alias("i_n"))
    )
    order_rows = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("o_n"))
    joined = lines.join(order_rows, "order_id").join(_review_sums_per_order(reviews), "order_id")
    w = F.col("i_n") * F.col("o_n")
    per_cat = joined.groupBy("product_category_name").agg(
        F.sum(w * F.col("r_sum")).alias("s"), F.sum(w * F.col("r_n")).alias("n")
    )
    return per_cat.select(
        "product_category_name",
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("average_review_score"),
    )


def product_sales_and_score(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product: item lines sold, and the mean numeric score over every (line of the
    product, review of the same order) pair."""
    per_product_order = items.groupBy("product_id", "order_id").agg(F.count(F.lit(1)).alias("c"))
    scored = per_product_order.join(_review_sums_per_order(reviews), "order_id", "left")
    per_product = scored.groupBy("product_id").agg(
        F.sum("c").alias("units_sold"),
        F.sum(F.col("c") * F.col("r_sum")).alias("s"),
        F.sum(F.col("c") * F.col("r_n")).alias("n"),
    )
    return per_product.select(
        "product_id", "units_sold", F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("avg_review_score")
    )


# ---------------------------------------------------------------------------
# revenue


def _money_sum(col) -> F.Column:
    return F.sum(col).cast(MONEY)


def category_revenue(items: DataFrame, orders: DataFrame, products: DataFrame, year: int = 2024) -> DataFrame:
    """Revenue per product category for orders purchased in ``year`` (usable times)."""
    in_year = (
        orders.where(F.col("order_purchase_timestamp").startswith(f"{year:04d}-"))
        .transform(usable_orders)
        .where(F.year("purchase_ts") == year)
        .select("order_id")
    )
    per_product = (
        items.select("order_id", "product_id", revenue().alias("rev"))
        .join(in_year, "order_id")
        .groupBy("product_id")
        .agg(F.sum("rev").alias("rev"))
    )
    joined = per_product.join(products.select("product_id", "product_category_name"), "product_id")
    return joined.groupBy("product_category_name").agg(_money_sum("rev").alias("total_sales"))


def monthly_category_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per purchase (year, month, category) over usable purchase times."""
    months = usable_orders(orders).select(
        "order_id", F.year("purchase_ts").alias("year"), F.month("purchase_ts").alias("month")
    )
    per_product = (
        items.select("order_id", "product_id", revenue().alias("rev"))
        .join(months, "order_id")
        .groupBy("year", "month", "product_id")
        .agg(F.sum("rev").alias("rev"))
    )
    joined = per_product.join(products.select("product_id", "product_category_name"), "product_id")
    return joined.groupBy("year", "month", "product_category_name").agg(_money_sum("rev").alias("total_sales"))


def best_selling_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """The category with the most item lines (ties to the smallest name, null last)."""
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    per_cat = (
        per_product.join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name")
        .agg(F.sum("n").alias("number_of_orders"))
    )
    return arg_max(per_cat, [F.col("number_of_orders").desc(), F.col("product_category_name").asc_nulls_last()])


def seller_revenue(items: DataFrame) -> DataFrame:
    """Revenue per seller."""
    return items.groupBy("seller_id").agg(_money_sum(revenue()).alias("total_sales"))


def seller_order_count(items: DataFrame, distinct: bool = False) -> DataFrame:
    """Item lines per seller, or distinct orders with ``distinct=True``."""
    n = F.countDistinct("order_id") if distinct else F.count(F.lit(1))
    return items.groupBy("seller_id").agg(n.alias("number_of_orders"))


def seller_ranking(items: DataFrame) -> DataFrame:
    """Sellers ranked by revenue (descending, null last), then distinct orders
    (descending); equal pairs share a rank.  The rank is computed in parallel."""
    per_seller = items.groupBy("seller_id").agg(
        _money_sum(revenue()).alias("total_sales"), F.countDistinct("order_id").alias("n_orders")
    )
    return global_rank(per_seller, [F.col("total_sales").desc_nulls_last(), F.col("n_orders").desc()])


def country_revenue(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and distinct orders per customer country over (line, order row, customer
    row) combinations."""
    per_order = items.groupBy("order_id").agg(F.sum(revenue()).alias("rev"))
    order_country = orders.select("order_id", "customer_trx_id").join(
        customers.select("customer_trx_id", "customer_country"), "customer_trx_id")
    joined = order_country.join(per_order, "order_id")
    return joined.groupBy("customer_country").agg(
        _money_sum("rev").alias("total_sales"), F.countDistinct("order_id").alias("n_orders")
    )


def order_values(items: DataFrame) -> DataFrame:
    """order_id, value: sum over the order's distinct item rows of price + freight
    (null freight counted as 0)."""
    distinct_rows = items.distinct()
    return distinct_rows.groupBy("order_id").agg(
        F.sum(F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0))).alias("value")
    )


# ---------------------------------------------------------------------------
# delivery


def delivery_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (item line, order row) pair with a carrier date: days from the shipping
    limit to handing over to the carrier (calendar dates), and whether late."""
    shipped = orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    joined = items.select("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date").join(
        shipped, "order_id"
    )
    delay = F.datediff(F.to_date("order_delivered_carrier_date"), F.to_date("shipping_limit_date"))
    return joined.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        delay.cast("int").alias("delay_days"), (delay > 0).alias("is_late"),
    )


def seller_delivery_lateness(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: shipped (line, order row) pairs, late ones and the mean delay."""
    d = delivery_performance(items, orders)
    return d.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_late")).alias("n_late"),
        F.avg("delay_days").alias("avg_delay_days"),
    )


def seller_monthly_lateness(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase (year, month): shipped (line, order row) pairs, late
    ones and the mean delay in days.  Order rows with an unusable purchase time are
    left out, since they have no month."""
    shipped = usable_orders(orders).where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date",
        F.year("purchase_ts").alias("year"), F.month("purchase_ts").alias("month"),
    )
    joined = items.select("order_id", "seller_id", "shipping_limit_date").join(shipped, "order_id")
    delay = F.datediff(F.to_date("order_delivered_carrier_date"), F.to_date("shipping_limit_date"))
    return joined.groupBy("seller_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(delay > 0).alias("n_late"),
        F.avg(delay).alias("avg_delay_days"),
    )


# ---------------------------------------------------------------------------
# customers


@dataclass(frozen=True)
class SegmentRule:
    """Thresholds of the customer segment label.

    - ``one_time``: a single order;
    - ``loyal_big_spender``: mean order value >= ``high_value`` and at most
      ``frequent_days`` days between purchases on average;
    - ``frequent``: at most ``frequent_days`` between purchases;
    - ``big_spender``: mean order value >= ``high_value``;
    - ``occasional``: everyone else.
    """

    high_value: float = 250.0
    frequent_days: float = 60.0


def customer_order_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer with usable orders: n_orders, avg_order_value, avg_days_between."""
    first_time = usable_orders(orders).groupBy("order_id").agg(
        F.min(F.struct("purchase_ts", "customer_trx_id")).alias("_first")
    )
    per_order = first_time.select("order_id", "_first.purchase_ts", "_first.customer_trx_id")
    valued = per_order.join(order_values(items), "order_id", "left").withColumn(
        "value", F.coalesce(F.col("value"), F.lit(0))
    )
    per_customer = valued.groupBy("customer_trx_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        (F.sum("value").cast("double") / F.count(F.lit(1))).alias("avg_order_value"),
        F.min("purchase_ts").alias("_first_ts"),
        F.max("purchase_ts").alias("_last_ts"),
    )
    span_days = F.timestamp_diff("SECOND", F.col("_first_ts"), F.col("_last_ts")) / F.lit(86400.0)
    return per_customer.select(
        "customer_trx_id",
        "n_orders",
        "avg_order_value",
        F.when(F.col("n_orders") > 1, span_days / (F.col("n_orders") - 1)).alias("avg_days_between"),
    )


def customer_segments(orders: DataFrame, items: DataFrame, rule: SegmentRule = SegmentRule()) -> DataFrame:
    """Per customer: orders, mean order value, mean days between purchases and a
    segment label from ``rule``."""
    f = customer_order_features(orders, items)
    big = F.col("avg_order_value") >= rule.high_value
    frequent = F.col("avg_days_between") <= rule.frequent_days
    segment = (
        F.when(F.col("n_orders") == 1, "one_time")
        .when(big & frequent, "loyal_big_spender")
        .when(frequent, "frequent")
        .when(big, "big_spender")
        .otherwise("occasional")
    )
    return f.withColumn("segment", segment)


# ---------------------------------------------------------------------------
# jobs over a data folder


def shop_table_schemas_job(spark: SparkSession, root: str) -> DataFrame:
    return shop_table_schemas(spark, root)


def shop_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shop_totals(t.shop_orders, t.shop_customers, t.order_items)


def orders_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders_by_country(t.shop_orders, t.shop_customers).orderBy(F.desc("number_of_orders"), "customer_country")


def orders_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_month(Tables(spark, root).shop_orders).orderBy("year", F.desc("month"))


def orders_by_status_month_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_status_month(Tables(spark, root).shop_orders)


def review_score_mean_job(spark: SparkSession, root: str) -> DataFrame:
    return review_score_mean(Tables(spark, root).order_reviews)


def review_score_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return review_score_distribution(Tables(spark, root).order_reviews)


def category_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_revenue(t.order_items, t.shop_orders, t.products)


def monthly_category_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_category_revenue(t.order_items, t.shop_orders, t.products)


def best_selling_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return best_selling_category(t.order_items, t.products)


def category_review_score_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_review_score(t.order_items, t.products, t.shop_orders, t.order_reviews)


def seller_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_revenue(Tables(spark, root).order_items).orderBy(F.desc_nulls_last("total_sales"), "seller_id")


def seller_order_count_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_order_count(Tables(spark, root).order_items)


def product_sales_and_score_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_sales_and_score(t.order_items, t.order_reviews)


def delivery_performance_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery_performance(t.order_items, t.shop_orders)


def seller_delivery_lateness_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return seller_delivery_lateness(t.order_items, t.shop_orders)


def customer_segments_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_segments(t.shop_orders, t.order_items)


def seller_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_ranking(Tables(spark, root).order_items)


def seller_monthly_lateness_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return seller_monthly_lateness(t.order_items, t.shop_orders)


def country_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return country_revenue(t.order_items, t.shop_orders, t.shop_customers)


def shop_orders_clean_job(spark: SparkSession, root: str) -> DataFrame:
    return shop_orders_clean(Tables(spark, root).shop_orders)


def shop_orders_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return shop_orders_quarantine(Tables(spark, root).shop_orders)


def order_reviews_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return order_reviews_quarantine(Tables(spark, root).order_reviews)


def order_reviews_clean_job(spark: SparkSession, root: str) -> DataFrame:
    return order_reviews_clean(Tables(spark, root).order_reviews)
