"""Structured Streaming versions of the running analyses.

The analyses in ``tessera.plans`` contain no sorts or driver steps, so most streaming
jobs apply the very same DataFrame function to a streaming DataFrame: Spark turns the
aggregation into a stateful operator whose state (per key partial sums and counts)
lives in the checkpoint.  A restarted query reloads that state and the logged source
offsets, so no row is lost or counted twice.

Each job has three parts:

- a pure function from a streaming DataFrame to the rows it emits;
- a ``start_*`` function that wires that function to a source table, a sink and a
  checkpoint folder and returns the running ``StreamingQuery``;
- a ``*_job(spark, data_folder)`` function that processes everything currently in the
  table (``availableNow`` trigger), waits, and returns the resulting table.

At scale, keep state in RocksDB (``spark.sql.streaming.stateStore.providerClass``, set
by ``tessera.session``) and size ``spark.sql.shuffle.partitions`` before the first run:
it fixes the number of state partitions for the life of the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import split_list
from tessera.functions.values import release_year
from tessera.plans import rating_lines as L
from tessera.plans import ratings as R
from tessera.plans import reviews as V
from tessera.plans import shop as S
from tessera.session import scratch_path
from tessera.sources.tables import table_path
from tessera.streaming.sinks import KeyedChangeTable, read_appended, start_append, with_trigger
from tessera.streaming.sources import table_stream

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts", "shard")
DEFAULT_LATENESS = "6 hours"


@dataclass(frozen=True)
class StreamFolders:
    """Where one streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamFolders:
        run = scratch_path(spark, name)
        return cls(f"{run}/output", f"{run}/checkpoint")


# ---------------------------------------------------------------------------
# stream transformations


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Running count and mean of non-null ratings per movie."""
    return R.rated(ratings).groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def review_word_counts(reviews: DataFrame) -> DataFrame:
    """Running occurrence count per token over review rows with an id."""
    tokens = V.review_tokens(reviews.where(F.col("id").isNotNull()))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("total_count"))


def category_sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Running row count per (category, sentiment as written; null is a group)."""
    return reviews.groupBy("category", "sentiment").agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Each distinct rating row once; the seen rows are kept in state (nulls are equal)."""
    return ratings.select(*RATING_COLUMNS).dropDuplicates(list(RATING_COLUMNS))


def hourly_ratings_watermarked(ratings: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Count and mean of ratings per event-time hour.

    A window is emitted once the watermark (latest event time seen minus ``lateness``)
    passes its end; rows arriving after that are dropped, so state stays bounded."""
    events = R.rated(ratings).where(F.col("ts").isNotNull()).withColumn(
        "event_time", F.timestamp_seconds("ts")
    )
    hourly = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("hour"))
        .agg(F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    )
    return hourly.select(
        F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "n_ratings", "avg_rating"
    )


def catalog_updates(movies: DataFrame) -> DataFrame:
    """Per movie, the listing with the largest line number seen so far, cleaned.

    Keeping the maximum per key makes the result independent of arrival order."""
    cleaned = movies.select(
        "movie_id",
        "line_no",
        F.trim("title").alias("title"),
        F.coalesce(split_list("genres"), F.array().cast("array<string>")).alias("genres"),
    ).withColumn("release_year", release_year("title"))
    latest = F.max_by(F.struct("title", "genres", "release_year"), F.struct("line_no", "title")).alias("_row")
    return cleaned.groupBy("movie_id").agg(latest).select("movie_id", "_row.*")


def late_line_alerts(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One alert per distinct (order_id, order_item_id, seller_id, delay_days) of item lines
    handed to the carrier after their limit.

    Either side may arrive first and any time apart, so both stay in state, repeated rows
    only once.
    """
    lines = items.select("order_id", "order_item_id", "seller_id", F.to_date("shipping_limit_date").alias("limit"))
    handed = orders.select("order_id", F.to_date("order_delivered_carrier_date").alias("handed"))
    joined = lines.dropDuplicates().join(handed.where("handed is not null").dropDuplicates(), "order_id")
    late = joined.withColumn("delay_days", F.datediff("handed", "limit")).where("delay_days > 0")
    return late.select("order_id", "order_item_id", "seller_id", "delay_days").dropDuplicates()


# ---------------------------------------------------------------------------
# wiring


def start_keyed(
    updates: DataFrame,
    keys: Sequence[str],
    folders: StreamFolders,
    available_now: bool = True,
    processing_time: str | None = None,
) -> tuple[StreamingQuery, KeyedChangeTable]:
    """Keep a keyed table current from a stream of updates (see ``KeyedChangeTable``)."""
    table = KeyedChangeTable(folders.output, keys, updates.schema)
    return table.start(updates, folders.checkpoint, available_now, processing_time), table


def _run_keyed(
    spark: SparkSession, name: str, source: str, transform, keys: Sequence[str], max_files: int | None = None
) -> DataFrame:
    folders = StreamFolders.fresh(spark, name)
    updates = transform(table_stream(spark, source, max_files))
    query, table = start_keyed(updates, keys, folders)
    query.awaitTermination()
    return table.read_current(spark)


def _run_append(spark: SparkSession, name: str, source: str, transform, max_files: int | None = None) -> DataFrame:
    folders = StreamFolders.fresh(spark, name)
    rows = transform(table_stream(spark, source, max_files))
    start_append(rows, folders.output, folders.checkpoint).awaitTermination()
    return read_appended(spark, folders.output, rows.schema)


class RatingLineIngest:
    """Parse arriving rating lines; append accepted rows and quarantine rejected ones.

    One micro-batch is parsed once and written to two tables, each in a folder of its
    own per batch (``batch_id=N``) with overwrite, so a batch replayed after a failure
    replaces its earlier output: every line lands exactly once."""

    def __init__(self, output: str):
        self.ratings_path = f"{output.rstrip('/')}/ratings"
        self.rejects_path = f"{output.rstrip('/')}/rejects"

    def write_batch(self, lines: DataFrame, batch_id: int) -> None:
        classified = L.classify_rating_lines(lines).persist()
        try:
            L.accepted_ratings(classified).write.mode("overwrite").parquet(f"{self.ratings_path}/batch_id={batch_id}")
            L.rejected_lines(classified).write.mode("overwrite").parquet(f"{self.rejects_path}/batch_id={batch_id}")
        finally:
            classified.unpersist()

    def start(
        self, lines: DataFrame, checkpoint: str, available_now: bool = True, processing_time: str | None = None
    ) -> StreamingQuery:
        writer = lines.writeStream.foreachBatch(self.write_batch).option("checkpointLocation", checkpoint)
        return with_trigger(writer, available_now, processing_time).start()

    def _read(self, spark: SparkSession, path: str, columns: Sequence[str], schema: str) -> DataFrame:
        return read_appended(spark, path, schema).select(*columns)

    def ratings(self, spark: SparkSession) -> DataFrame:
        schema = "file string, line_no bigint, user_id string, movie_id string, rating double, ts bigint"
        return self._read(spark, self.ratings_path, L.PARSED_COLUMNS, schema)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.rejects_path, L.REJECT_COLUMNS,
                          "file string, line_no bigint, line string, reason string")


# ---------------------------------------------------------------------------
# jobs over a data folder


def movie_rating_stats_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return _run_keyed(spark, "movie-rating-stats", table_path(root, "movie_ratings"), movie_rating_stats, ["movie_id"])


def yearly_ratings_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return _run_keyed(spark, "yearly-ratings", table_path(root, "movie_ratings"), R.yearly_ratings, ["year"])


def ratings_dedup_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return _run_append(spark, "ratings-dedup", table_path(root, "movie_ratings"), distinct_ratings)


def hourly_ratings_watermarked_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return _run_append(spark, "hourly-ratings", table_path(root, "movie_ratings"), hourly_ratings_watermarked)


def review_word_counts_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return _run_keyed(spark, "review-word-counts", table_path(root, "hotel_reviews"), review_word_counts, ["word"])


def orders_by_month_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return _run_keyed(spark, "orders-by-month", table_path(root, "shop_orders"), S.orders_by_month, ["year", "month"])


def seller_revenue_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return _run_keyed(spark, "seller-revenue", table_path(root, "order_items"), S.seller_revenue, ["seller_id"])


def category_sentiment_counts_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return _run_keyed(
        spark, "category-sentiment", table_path(root, "hotel_reviews"), category_sentiment_counts,
        ["category", "sentiment"],
    )


def movie_catalog_upsert_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return _run_keyed(spark, "movie-catalog", table_path(root, "movies"), catalog_updates, ["movie_id"])


def rating_lines_ingest_stream_job(spark: SparkSession, root: str) -> DataFrame:
    folders = StreamFolders.fresh(spark, "rating-lines-ingest")
    ingest = RatingLineIngest(folders.output)
    lines = table_stream(spark, table_path(root, "rating_lines"))
    ingest.start(lines, folders.checkpoint).awaitTermination()
    return ingest.ratings(spark)


def late_line_alerts_stream_job(spark: SparkSession, root: str) -> DataFrame:
    folders = StreamFolders.fresh(spark, "late-line-alerts")
    alerts = late_line_alerts(*(table_stream(spark, table_path(root, t)) for t in ("order_items", "shop_orders")))
    start_append(alerts, folders.output, folders.checkpoint).awaitTermination()
    return read_appended(spark, folders.output, alerts.schema)
