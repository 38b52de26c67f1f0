import os

from pyspark.sql import functions as F
from tessera.sources.tables import Tables, read_csv_table

from .conftest import data_path


def test_csv_tables_round_trip_with_inferred_types(spark, scratch):
    t = Tables(spark, data_path("odd"))
    items = t.order_items
    path = os.path.join(scratch, "Order_Items")
    upper = items.toDF(*[c.title() for c in items.columns])
    upper.write.option("header", "true").option("sep", ";").csv(path)
    back = read_csv_table(spark, path)
    assert back.columns == items.columns
    types = dict(back.dtypes)
    assert types["order_item_id"] == "int" and types["price"] in ("double", "decimal(18,2)")
    assert back.count() == items.count()
    as_text = read_csv_table(spark, path, infer_types=False)
    assert set(dict(as_text.dtypes).values()) == {"string"}
    total = back.agg(F.sum("price")).first()[0]
    assert abs(float(total) - float(items.agg(F.sum("price")).first()[0])) < 1e-6
