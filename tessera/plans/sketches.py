"""Approximate statistics with stated error bounds.

- distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1% relative
  standard deviation; sketches merge across tasks, so a hot key is never gathered;
- rating quantiles are computed exactly from a (genre, rating value) histogram: the
  ratings take few distinct values, so the histogram is tiny and a cumulative window
  over it picks real ratings at the requested ranks;
- order-value quantiles use Spark's mergeable quantile sketch (``percentile_approx``)
  with accuracy 10,000, i.e. a rank error of at most 0.01% of each group;
- frequent words are counted exactly with partial aggregation and compared against
  the total token count, attached as a scalar subquery (no join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans import ratings as R
from tessera.plans import reviews as V
from tessera.plans import shop as S
from tessera.sources.tables import Tables

# Up to 2**14 registers per group (under 1% standard error); small groups stay small.
SKETCH_LG_SIZE = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_raters_per_movie(ratings: DataFrame, lg_size: int = SKETCH_LG_SIZE) -> DataFrame:
    """Estimated distinct users per movie over non-null ratings (repeats never change it)."""
    return R.rated(ratings).groupBy("movie_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_size)).alias("est_users"))


def approx_distinct_customers_by_month(orders: DataFrame, lg_size: int = SKETCH_LG_SIZE) -> DataFrame:
    """Estimated distinct ordering customers per purchase (year, month)."""
    ts = F.col("purchase_ts")
    return S.usable_orders(orders).groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_trx_id", lg_size)).alias("est_customers")
    )


def rating_quantiles_per_genre(
    ratings: DataFrame, movies: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9)
) -> DataFrame:
    """Per genre, the ratings at the given ranks (columns p50, p90, ...).

    A rating at probability p is the smallest value whose cumulative count reaches
    ceil(p * n).  Ratings are first counted per (movie, value), then per (genre,
    value), so the window that accumulates counts sees one row per distinct value.
    """
    per_movie_value = R.rated(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    genres = R.movie_listings(movies).select("movie_id", F.explode("genre_list").alias("genre"))
    hist = per_movie_value.join(genres, "movie_id").groupBy("genre", "rating").agg(F.sum("c").alias("c"))
    w = Window.partitionBy("genre").orderBy("rating").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("genre"))
    )
    aggs = [
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(p)), F.col("rating"))).alias(f"p{round(p * 100)}")
        for p in probabilities
    ]
    return cum.groupBy("genre").agg(*aggs)


def approx_rating_quantiles_per_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Median and 90th percentile of ratings per genre (genre, p50, p90)."""
    return rating_quantiles_per_genre(ratings, movies, (0.5, 0.9))


def approx_order_value_quantiles(
    items: DataFrame, orders: DataFrame, customers: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Quartiles and 99th percentile of order value per customer country.

    An order counts once in each country it matches; unmatched orders are dropped.
    """
    values = S.order_values(items)
    countries = (
        orders.select("order_id", "customer_trx_id")
        .join(customers.select("customer_trx_id", "customer_country"), "customer_trx_id")
        .select("order_id", "customer_country")
        .distinct()
    )
    joined = values.join(countries, "order_id").select("customer_country", F.col("value").cast("double").alias("v"))
    q = F.percentile_approx("v", [0.25, 0.5, 0.75, 0.99], accuracy)
    return joined.groupBy("customer_country").agg(q.alias("q")).select(
        "customer_country",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))],
    )


def approx_frequent_words(reviews: DataFrame, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all review tokens (default tokenizer, all
    rows), with their counts."""
    counts = V.review_tokens(reviews).groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= total * F.lit(support))


# ---------------------------------------------------------------------------
# jobs over a data folder


def approx_distinct_raters_per_movie_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_raters_per_movie(Tables(spark, root).movie_ratings)


def approx_distinct_customers_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_by_month(Tables(spark, root).shop_orders)


def approx_rating_quantiles_per_genre_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_rating_quantiles_per_genre(t.movie_ratings, t.movies)


def approx_order_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_order_value_quantiles(t.order_items, t.shop_orders, t.shop_customers)


def approx_frequent_words_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_frequent_words(Tables(spark, root).hotel_reviews)
