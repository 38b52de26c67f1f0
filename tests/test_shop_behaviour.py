"""Baskets, cohorts, lateness and the wide sales table, against SQL and hand-worked rows."""

import pytest

from tessera.plans import sales_facts as A
from tessera.plans import shop_behaviour as B
from tessera.plans import shop_behaviour_sql as SQL

from .conftest import data_path
from .support import assert_same, duck

CASES = [
    (B.categories_bought_together_job, SQL.CATEGORIES_BOUGHT_TOGETHER),
    (B.customer_cohort_retention_job, SQL.CUSTOMER_COHORT_RETENTION),
    (B.late_delivery_review_scores_job, SQL.LATE_DELIVERY_REVIEW_SCORES),
    (A.sales_line_facts_job, SQL.SALES_LINE_FACTS),
]


@pytest.mark.parametrize("job, sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, job, sql, folder):
    root = data_path(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_baskets_ignore_repeated_lines_and_unknown_products(spark):
    items = spark.createDataFrame(
        [("o1", "p1"), ("o1", "p1"), ("o1", "p2"), ("o2", "p1"), ("o3", "p2"), ("o4", "gone"), ("o5", "p3")],
        "order_id string, product_id string")
    products = spark.createDataFrame([("p1", "b"), ("p2", "a"), ("p3", None)], "product_id string, product_category_name string")
    row, = B.categories_bought_together(items, products).collect()
    assert (row.category_a, row.category_b, row.n_orders) == ("a", "b", 1)
    assert row.support == pytest.approx(1 / 3) and row.lift == pytest.approx((1 / 3) / (2 / 3 * 2 / 3))


def test_cohorts_count_a_customer_once_a_month(spark):
    orders = spark.createDataFrame(
        [("x", "2023-12-31 23:59"), ("x", "2024-02-01 00:00"), ("x", "2024-02-03 10:00"), ("y", "2023-12-01 08:00"),
         ("z", "2024-02-30 08:00")], "customer_trx_id string, order_purchase_timestamp string")
    got = sorted(tuple(r) for r in B.customer_cohort_retention(orders).collect())
    assert got == [(2023, 12, 0, 2, 1.0), (2023, 12, 2, 1, 0.5)]


def test_first_per_key_puts_nulls_last(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", "b", 2), ("k", "b", None), ("n", None, None)], "k string, a string, b int")
    assert sorted(tuple(r) for r in A.first_per_key(df, ["k"]).collect()) == [("k", "b", 2), ("n", None, None)]
