import os

import pytest

from tessera.__main__ import main, resolve
from tessera.plans import shop

from .conftest import data_path


def test_resolve_finds_jobs_by_module_and_name():
    assert resolve("shop.seller_revenue_job") is shop.seller_revenue_job
    assert resolve("tessera.plans.shop.seller_revenue_job") is shop.seller_revenue_job
    with pytest.raises(SystemExit):
        resolve("shop.seller_revenue")
    with pytest.raises(SystemExit):
        resolve("nowhere.thing_job")


def test_run_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "sellers")
    main(["shop.seller_revenue_job", "--data", data_path("odd"), "--out", out, "--format", "csv"])
    back = spark.read.option("header", "true").csv(out)
    assert back.count() == shop.seller_revenue_job(spark, data_path("odd")).count()
