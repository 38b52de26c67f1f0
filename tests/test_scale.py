"""Behaviour that only shows on larger or skewed inputs, all of it made up here."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.values import exact_mean_text, parse_minute_timestamp
from tessera.operators.ranking import global_rank
from tessera.plans import reviews, shop

from .conftest import data_path


def test_parallel_rank_equals_a_single_window(spark, scratch):
    sellers = spark.range(500_000).select(
        "id", F.pmod(F.hash("id"), F.lit(90_000)).alias("sales"), F.pmod(F.hash("id", F.lit(1)), F.lit(5)).alias("orders"))
    order = [F.desc_nulls_last("sales"), F.desc("orders")]
    path = f"{scratch}/ranks"
    global_rank(sellers, order).write.parquet(path)
    ranked = spark.read.parquet(path).withColumn("expected", F.rank().over(Window.orderBy(*order)))
    assert ranked.count() == 500_000
    assert ranked.where("rank <> expected").count() == 0


def test_adaptive_execution_splits_a_hot_join_key(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Half of all rows belong to user 0.
        facts = spark.range(0, 400_000, 1, 16).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("user"), F.rand(1).alias("x"))
        joined = facts.join(spark.range(400_000).withColumnRenamed("id", "user"), "user")
        assert len(joined.collect()) == 400_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_every_score_is_clean_or_in_quarantine(spark):
    scores = ["5", "05", "99999999999", "5\n", "4.5", None]
    rows = spark.createDataFrame([(str(i), "o", s, None) for i, s in enumerate(scores)],
                                 "review_id string, order_id string, review_score string, review_creation_date timestamp_ntz")
    clean = {r.review_id for r in shop.order_reviews_clean(rows).collect()}
    aside = {r.review_id: r.reason for r in shop.order_reviews_quarantine(rows).collect()}
    assert clean == {"0", "1"}
    assert aside == {"2": "out_of_range", "3": "not_digits", "4": "not_digits", "5": "missing"}
    assert shop.review_score_mean(rows).first()[0] == (5 + 5 + 99999999999) / 3


def test_times_and_means_at_their_limits(spark):
    row = spark.sql("select '2023-01-02 03:04\n' as t, 9000000000000D as total, 2000000000000 as n")
    assert row.select(parse_minute_timestamp("t"), exact_mean_text("total", "n", 2)).first()[:] == (None, "4.50")


def test_reports_come_sorted(spark):
    folder = data_path("sf0.01")
    for job, column in ((shop.orders_by_country_job, "number_of_orders"), (shop.seller_revenue_job, "total_sales"),
                        (reviews.reviews_by_category_job, "total_comments"), (reviews.reviews_by_aspect_job, "total_comments")):
        values = [r[column] for r in job(spark, folder).collect() if r[column] is not None]
        assert values == sorted(values, reverse=True)
    months = [(r.year, -r.month) for r in shop.orders_by_month_job(spark, folder).collect()]
    assert months == sorted(months)
