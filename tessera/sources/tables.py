"""Access to the stored tables of one data folder.

A data folder holds one Parquet file or Parquet directory per table, named
``<table>.parquet``.  Reading is lazy: Catalyst prunes the columns a query does not use
and pushes its filters into the scan, so loading a table here costs nothing until an
action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the analyses read, grouped by subject.
RATING_TABLES = ("movies", "movie_ratings", "rating_lines", "viewers", "occupations")
REVIEW_TABLES = ("hotel_reviews", "stop_words")
SHOP_TABLES = ("shop_orders", "shop_customers", "order_items", "products", "order_reviews")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    # ratings
    @property
    def movies(self) -> DataFrame:
        return self.read("movies")

    @property
    def movie_ratings(self) -> DataFrame:
        return self.read("movie_ratings")

    @property
    def rating_lines(self) -> DataFrame:
        return self.read("rating_lines")

    @property
    def viewers(self) -> DataFrame:
        return self.read("viewers")

    @property
    def occupations(self) -> DataFrame:
        return self.read("occupations")

    # review text
    @property
    def hotel_reviews(self) -> DataFrame:
        return self.read("hotel_reviews")

    @property
    def stop_words(self) -> DataFrame:
        return self.read("stop_words")

    # shop
    @property
    def shop_orders(self) -> DataFrame:
        return self.read("shop_orders")

    @property
    def shop_customers(self) -> DataFrame:
        return self.read("shop_customers")

    @property
    def order_items(self) -> DataFrame:
        return self.read("order_items")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def order_reviews(self) -> DataFrame:
        return self.read("order_reviews")


def read_csv_table(spark: SparkSession, path: str, sep: str = ";", infer_types: bool = True) -> DataFrame:
    """A delimited file or folder with a header row, as exported by spreadsheets and
    shop systems.  Column names are lower-cased so ``Order_ID`` and ``order_id`` name
    the same column; with ``infer_types`` Spark reads all of the data to choose types
    (one extra pass), otherwise every column is text."""
    df = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("inferSchema", "true" if infer_types else "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("preferDate", "false")
        .csv(path)
    )
    return df.toDF(*[c.lower() for c in df.columns])
