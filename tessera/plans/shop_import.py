"""Load the shop tables from CSV exports and report what arrived.

Column names come from the header and types from all values, so the report shows what a
shop system really exported, whatever it was meant to hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import trim_control
from tessera.functions.values import DECIMAL_PATTERN, INTEGER_PATTERN
from tessera.session import scratch_path
from tessera.sources.tables import SHOP_TABLES, Tables

# Text comes back unchanged: quotes are doubled, outer spaces and line breaks kept.
CSV_OPTIONS = {
    "sep": ";", "header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# A calendar day and a time of day; seconds and their fraction may be missing.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?\z"


def type_tests(text: Column) -> dict[str, Column]:
    """Whether a text fits each type, from the narrowest to the widest; any fits string."""
    return {
        "int": text.rlike(INTEGER_PATTERN) & text.try_cast("int").isNotNull(),
        "bigint": text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(),
        "double": trim_control(text).rlike(DECIMAL_PATTERN),
        "timestamp": text.rlike(TIMESTAMP_PATTERN) & text.try_cast("timestamp_ntz").isNotNull(),
    }


def column_report(df: DataFrame) -> DataFrame:
    """One row per column of a table of texts: column_name, position, data_type (the first
    that fits every filled value), n_rows, n_filled (not null or empty), n_distinct.

    Equal values are counted before they are tested and shuffled.
    """
    spark, names = df.sparkSession, df.columns
    values = df.select(F.posexplode(F.array(*(df[c] for c in names))).alias("pos", "value"))
    counts = values.groupBy("pos", F.nullif("value", F.lit("")).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    tests = type_tests(F.col("value"))
    stats = counts.groupBy("pos").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_filled"),
        F.count("value").alias("n_distinct"), *(F.bool_and(F.when(F.col("value").isNotNull(), test)).alias(name) for name, test in tests.items()),
    )
    first = F.coalesce(*(F.when(F.coalesce(name, F.lit(True)), F.lit(name)) for name in tests), F.lit("string"))
    columns = spark.createDataFrame(list(enumerate(names)), "pos int, column_name string")
    return columns.join(stats, "pos", "left").select(
        "column_name", (F.col("pos") + 1).alias("position"), first.alias("data_type"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_filled", "n_distinct")),
    )


def shop_csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """The report for the CSV exports ``<folder>/<table>`` of all shop tables."""
    report = None
    for name in SHOP_TABLES:
        part = column_report(spark.read.options(**CSV_OPTIONS).csv(f"{folder}/{name}"))
        part = part.select(F.lit(name).alias("table_name"), "*")
        report = part if report is None else report.unionByName(part)
    return report


def shop_csv_import_job(spark: SparkSession, root: str) -> DataFrame:
    """Exports the shop tables as CSV and imports them again."""
    folder = scratch_path(spark, "shop-csv")
    for name in SHOP_TABLES:
        Tables(spark, root).read(name).write.options(**CSV_OPTIONS).csv(f"{folder}/{name}")
    return shop_csv_import(spark, folder)
