import datetime as dt
import os
from decimal import Decimal

import pytest

from tessera.plans import shop as S
from tessera.plans import shop_sql as SQL
from tessera.sources.tables import Tables

from .conftest import data_path
from .support import assert_same, duck

CASES = {
    "shop_table_schemas": (S.shop_table_schemas_job, SQL.SHOP_TABLE_SCHEMAS,
                           "table_name:string,column_name:string,position:int,data_type:string"),
    "shop_totals": (S.shop_totals_job, SQL.SHOP_TOTALS,
                    "total_orders:bigint,unique_customers:bigint,unique_sellers:bigint"),
    "orders_by_country": (S.orders_by_country_job, SQL.ORDERS_BY_COUNTRY,
                          "customer_country:string,number_of_orders:bigint"),
    "orders_by_month": (S.orders_by_month_job, SQL.ORDERS_BY_MONTH, "year:int,month:int,num_rows:bigint"),
    "orders_by_status_month": (S.orders_by_status_month_job, SQL.ORDERS_BY_STATUS_MONTH,
                               "year:int,month:int,order_status:string,n_orders:bigint"),
    "review_score_mean": (S.review_score_mean_job, SQL.REVIEW_SCORE_MEAN, "avg_review_score:double"),
    "review_score_distribution": (S.review_score_distribution_job, SQL.REVIEW_SCORE_DISTRIBUTION,
                                  "review_score:int,n_reviews:bigint"),
    "category_revenue": (S.category_revenue_job, SQL.CATEGORY_REVENUE,
                         "product_category_name:string,total_sales:decimal(38,2)"),
    "monthly_category_revenue": (S.monthly_category_revenue_job, SQL.MONTHLY_CATEGORY_REVENUE,
                                 "year:int,month:int,product_category_name:string,total_sales:decimal(38,2)"),
    "best_selling_category": (S.best_selling_category_job, SQL.BEST_SELLING_CATEGORY,
                              "product_category_name:string,number_of_orders:bigint"),
    "category_review_score": (S.category_review_score_job, SQL.CATEGORY_REVIEW_SCORE,
                              "product_category_name:string,average_review_score:double"),
    "seller_revenue": (S.seller_revenue_job, SQL.SELLER_REVENUE, "seller_id:string,total_sales:decimal(38,2)"),
    "seller_order_count": (S.seller_order_count_job, SQL.SELLER_ORDER_COUNT, "seller_id:string,number_of_orders:bigint"),
    "product_sales_and_score": (S.product_sales_and_score_job, SQL.PRODUCT_SALES_AND_SCORE,
                                "product_id:string,units_sold:bigint,avg_review_score:double"),
    "delivery_performance": (S.delivery_performance_job, SQL.DELIVERY_PERFORMANCE,
                             "order_id:string,order_item_id:int,product_id:string,seller_id:string,"
                             "delay_days:int,is_late:boolean"),
    "seller_delivery_lateness": (S.seller_delivery_lateness_job, SQL.SELLER_DELIVERY_LATENESS,
                                 "seller_id:string,n_lines:bigint,n_late:bigint,avg_delay_days:double"),
    "country_revenue": (S.country_revenue_job, SQL.COUNTRY_REVENUE,
                        "customer_country:string,total_sales:decimal(38,2),n_orders:bigint"),
    "seller_ranking": (S.seller_ranking_job, SQL.SELLER_RANKING,
                       "seller_id:string,total_sales:decimal(38,2),n_orders:bigint,rank:int"),
    "shop_orders_clean": (S.shop_orders_clean_job, SQL.SHOP_ORDERS_CLEAN,
                          "order_id:string,customer_trx_id:string,order_status:string,purchase_ts:timestamp_ntz,"
                          "order_delivered_carrier_date:timestamp_ntz"),
    "order_reviews_clean": (S.order_reviews_clean_job, SQL.ORDER_REVIEWS_CLEAN,
                            "review_id:string,order_id:string,review_score:int,review_creation_date:timestamp_ntz"),
    "customer_segments": (S.customer_segments_job, SQL.CUSTOMER_SEGMENTS,
                          "customer_trx_id:string,n_orders:bigint,avg_order_value:double,"
                          "avg_days_between:double,segment:string"),
    "seller_monthly_lateness": (S.seller_monthly_lateness_job, SQL.SELLER_MONTHLY_LATENESS,
                                "seller_id:string,year:int,month:int,n_lines:bigint,n_late:bigint,"
                                "avg_delay_days:double"),
    "shop_orders_quarantine": (S.shop_orders_quarantine_job, SQL.SHOP_ORDERS_QUARANTINE,
                               "order_id:string,customer_trx_id:string,order_status:string,"
                               "order_purchase_timestamp:string,order_delivered_carrier_date:timestamp_ntz,"
                               "reason:string"),
    "order_reviews_quarantine": (S.order_reviews_quarantine_job, SQL.ORDER_REVIEWS_QUARANTINE,
                                 "review_id:string,order_id:string,review_score:string,"
                                 "review_creation_date:timestamp_ntz,reason:string"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_and_quarantine_partition_the_rows(spark, folder):
    t = Tables(spark, data_path(folder))
    usable = S.usable_orders(t.shop_orders).count()
    assert usable + S.shop_orders_quarantine(t.shop_orders).count() == t.shop_orders.count()
    for rng in (None, (1, 5)):
        bad = S.order_reviews_quarantine(t.order_reviews, rng)
        good = t.order_reviews.where(S.parse_digits("review_score", rng).isNotNull()).count()
        assert good + bad.count() == t.order_reviews.count()
    reasons = {r.reason for r in S.order_reviews_quarantine(t.order_reviews, (1, 5)).collect()}
    assert reasons <= {"missing", "not_digits", "out_of_range"} and "out_of_range" in reasons


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, folder):
    job, sql, schema = CASES[name]
    root = data_path(folder)
    df = job(spark, root)
    assert df.schema.simpleString() == f"struct<{schema}>"
    assert_same(df, duck(root), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_features_match_duckdb_sql(spark, folder):
    root = data_path(folder)
    t = Tables(spark, root)
    seg = S.customer_segments(t.shop_orders, t.order_items)
    assert seg.schema.simpleString() == (
        "struct<customer_trx_id:string,n_orders:bigint,avg_order_value:double,avg_days_between:double,segment:string>"
    )
    assert_same(seg.drop("segment"), duck(root), SQL.CUSTOMER_SEGMENT_FEATURES)
    labels = {r.segment for r in seg.select("segment").distinct().collect()}
    assert labels <= {"one_time", "loyal_big_spender", "frequent", "big_spender", "occasional"}


def test_category_revenue_year_filter_reaches_scan(spark):
    t = Tables(spark, data_path("sf0.01"))
    plan = S.category_revenue(t.order_items, t.shop_orders, t.products, 2023)._jdf.queryExecution().executedPlan()
    assert "StringStartsWith(order_purchase_timestamp,2023-)" in plan.toString()


def test_year_parameter(spark):
    t = Tables(spark, data_path("sf0.01"))
    years = {r.year for r in S.orders_by_month(t.shop_orders).select("year").distinct().collect()}
    total = S.monthly_category_revenue(t.order_items, t.shop_orders, t.products)
    for y in years:
        a = {r[0]: r[1] for r in S.category_revenue(t.order_items, t.shop_orders, t.products, y).collect()}
        b = {r[0]: r[1] for r in total.where(f"year = {y}").groupBy("product_category_name")
             .agg({"total_sales": "sum"}).collect()}
        assert a == b


def test_hand_written_scores_and_times(spark):
    # Made-up review scores and purchase times covering the dirty forms.
    reviews = spark.createDataFrame(
        [("r1", "o1", "5", None), ("r2", "o1", "10", None), ("r3", "o2", "4.5", None), ("r4", "o2", "-1", None),
         ("r5", "o3", "n/a", None), ("r6", "o3", None, None), ("r7", "o4", "05", None), ("r8", "o4", " 4", None)],
        "review_id string, order_id string, review_score string, review_creation_date timestamp_ntz",
    )
    assert S.review_score_mean(reviews).first()[0] == pytest.approx(20 / 3)
    assert S.review_score_mean(reviews, (1, 5)).first()[0] == 5.0
    orders = spark.createDataFrame(
        [("o1", "c", "delivered", "2024-02-29 10:00", None), ("o2", "c", "delivered", "2023-02-30 10:00", None),
         ("o3", "c", "delivered", None, None), ("o4", "c", "delivered", "2024-03-01 10:00:00", None)],
        "order_id string, customer_trx_id string, order_status string, order_purchase_timestamp string, "
        "order_delivered_carrier_date timestamp_ntz",
    )
    assert [tuple(r) for r in S.orders_by_month(orders).collect()] == [(2024, 2, 1)]
    assert S.shop_orders_quarantine(orders).count() == 3


def test_item_lines_versus_distinct_orders(spark):
    items = spark.createDataFrame(
        [("o1", 1, "p", "s", Decimal("1.00"), Decimal("1.00"), dt.datetime(2024, 1, 1)),
         ("o1", 2, "p", "s", Decimal("1.00"), None, dt.datetime(2024, 1, 1))],
        "order_id string, order_item_id int, product_id string, seller_id string, price decimal(18,2), "
        "freight_value decimal(18,2), shipping_limit_date timestamp_ntz",
    )
    assert S.seller_order_count(items).first().number_of_orders == 2
    assert S.seller_order_count(items, distinct=True).first().number_of_orders == 1
    assert S.seller_revenue(items).first().total_sales == Decimal("2.00")


def test_clean_writers_replace_output(spark, scratch):
    t = Tables(spark, data_path("odd"))
    clean, quarantine = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    for _ in range(2):
        S.write_shop_orders_clean(t.shop_orders, clean, quarantine)
    n_clean = spark.read.parquet(clean).count()
    n_bad = spark.read.parquet(quarantine).count()
    assert n_clean == S.shop_orders_clean(t.shop_orders).count()
    assert n_bad == t.shop_orders.count() - S.usable_orders(t.shop_orders).count()


def test_csv_table_schemas_report_inferred_types(spark, scratch):
    t = Tables(spark, data_path("odd"))
    paths = {}
    for name in ("products", "order_items"):
        path = os.path.join(scratch, name)
        df = t.read(name)
        df.toDF(*[c.upper() for c in df.columns]).write.option("header", "true").option("sep", ";").csv(path)
        paths[name] = path
    got = {(r.table_name, r.column_name): r.data_type for r in S.csv_table_schemas(spark, paths).collect()}
    assert got[("products", "product_id")] == "string"
    assert got[("products", "product_weight_g")] == "int"
    assert got[("order_items", "order_item_id")] == "int"
    assert len(got) == len(t.products.columns) + len(t.order_items.columns)
