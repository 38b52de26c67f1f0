import os

from tessera.plans import shop_import as I
from tessera.sources.tables import SHOP_TABLES, Tables

from .conftest import data_path


def test_text_survives_csv(spark, scratch):
    # Made-up values with everything that CSV gives a meaning.
    texts = ['a;b', 'say "hi"', '"', "line\nbreak", "cr\rhere", "cr lf\r\n", "  outer ", "back\\slash", "\\", "\t", "#x", "é"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    path = os.path.join(scratch, "csv")
    df.write.options(**I.CSV_OPTIONS).csv(path)
    back = spark.read.options(**I.CSV_OPTIONS).csv(path)
    assert back.columns == ["i", "t"]
    assert [t for _, t in sorted((int(r.i), r.t) for r in back.collect())] == texts


def test_first_type_that_fits_all_values(spark):
    columns = {
        "i": ["1", "-7", None], "b": ["1", "3000000000", ""], "d": [" 1.5 ", "2", "2"], "t": ["2024-02-29 10:00", "2024-01-01T10:00:05", None],
        "s": ["2024-02-30 10:00", "2024-01-01 10:00", "x"], "w": [" 4", "4", "4"], "empty": [None, "", None],
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    got = {r.column_name: (r.data_type, r.n_rows, r.n_filled, r.n_distinct) for r in I.column_report(df).collect()}
    assert got == {
        "i": ("int", 3, 2, 2), "b": ("bigint", 3, 2, 2), "d": ("double", 3, 3, 2), "t": ("timestamp", 3, 2, 2),
        "s": ("string", 3, 3, 3), "w": ("double", 3, 3, 2), "empty": ("int", 3, 0, 0),
    }


def test_import_counts_what_the_tables_hold(spark):
    root = data_path("sf0.001")
    rows = {(r.table_name, r.column_name): r for r in I.shop_csv_import_job(spark, root).collect()}
    for name in SHOP_TABLES:
        table = Tables(spark, root).read(name)
        for pos, column in enumerate(table.columns, start=1):
            r = rows.pop((name, column))
            assert (r.position, r.n_rows) == (pos, table.count())
            filled = table.where(f"{column} is not null and cast({column} as string) <> ''").select(column)
            assert (r.n_filled, r.n_distinct) == (filled.count(), filled.distinct().count())
    assert not rows
