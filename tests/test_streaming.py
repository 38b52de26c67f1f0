"""Streaming jobs: final state equals the batch analysis, across several micro-batches,
a stop and restart, and a replayed batch."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tessera.plans import ratings as R
from tessera.plans import reviews as V
from tessera.plans import shop as S
from tessera.sources.tables import Tables
from tessera.streaming import jobs as J
from tessera.streaming import jobs_sql as JQ
from tessera.streaming.sources import table_stream

from .conftest import data_path
from .support import _norm, assert_same, duck


def bag(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def assert_same_rows(got, want):
    assert got.columns == want.columns
    g, w = bag(got), bag(want)
    assert g == w, (list((g - w).items())[:5], list((w - g).items())[:5])


def forget_last_commit(checkpoint: str) -> None:
    """Remove the newest commit record (and its checksum file), as after a crash
    between writing a batch's output and committing it."""
    folder = os.path.join(checkpoint, "commits")
    last = max((c for c in os.listdir(folder) if c.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(folder, name)):
            os.remove(os.path.join(folder, name))


def split_table(src: str, folder: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files in row order, as uploads arriving one by one."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"chunk-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


BATCH = {
    "movie_ratings": [
        ("stats", J.movie_rating_stats, ["movie_id"],
         lambda t: R.movie_rating_summary(t.movie_ratings, t.movies).select("movie_id", "n_ratings", "avg_rating")),
        ("yearly", R.yearly_ratings, ["year"], lambda t: R.yearly_ratings(t.movie_ratings)),
    ],
    "hotel_reviews": [
        ("words", J.review_word_counts, ["word"],
         lambda t: V.frequent_words(t.hotel_reviews, above=-1)),
        ("sentiment", J.category_sentiment_counts, ["category", "sentiment"],
         lambda t: t.hotel_reviews.groupBy("category", "sentiment").count().withColumnRenamed("count", "n_rows")),
    ],
    "shop_orders": [("months", S.orders_by_month, ["year", "month"], lambda t: S.orders_by_month(t.shop_orders))],
    "order_items": [("sellers", S.seller_revenue, ["seller_id"], lambda t: S.seller_revenue(t.order_items))],
    "movies": [("catalog", J.catalog_updates, ["movie_id"], lambda t: R.movie_catalog_latest(t.movies))],
}
CASES = [(table, *case) for table, cases in BATCH.items() for case in cases]


@pytest.mark.parametrize("table,name,transform,keys,batch", CASES, ids=[c[1] for c in CASES])
def test_keyed_stream_restart_and_replay(spark, scratch, table, name, transform, keys, batch):
    root = data_path("odd")
    files = split_table(os.path.join(root, f"{table}.parquet"), os.path.join(scratch, "in"), 4)
    arrived = os.path.join(scratch, "arrived")
    os.makedirs(arrived)
    folders = J.StreamFolders(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))

    def run():
        stream = table_stream(spark, arrived, max_files_per_trigger=1)
        query, tbl = J.start_keyed(transform(stream), keys, folders)
        query.awaitTermination()
        return tbl

    for f in files[:2]:
        os.rename(f, os.path.join(arrived, os.path.basename(f)))
    run()
    for f in files[2:]:
        os.rename(f, os.path.join(arrived, os.path.basename(f)))
    tbl = run()
    commits = sorted((c for c in os.listdir(os.path.join(folders.checkpoint, "commits")) if c.isdigit()), key=int)
    assert len(commits) >= 4
    want = batch(Tables(spark, root))
    assert_same_rows(tbl.read_current(spark), want)
    # The batch whose commit is forgotten is replayed and must not be counted twice.
    forget_last_commit(folders.checkpoint)
    assert_same_rows(run().read_current(spark), want)


def test_dedup_across_batches_and_restart(spark, scratch):
    root = data_path("odd")
    files = split_table(os.path.join(root, "movie_ratings.parquet"), os.path.join(scratch, "in"), 3)
    arrived = os.path.join(scratch, "arrived")
    os.makedirs(arrived)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, f in enumerate(files):
        os.rename(f, os.path.join(arrived, os.path.basename(f)))
        rows = J.distinct_ratings(table_stream(spark, arrived, max_files_per_trigger=1))
        J.start_append(rows, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    assert_same_rows(got, Tables(spark, root).movie_ratings.distinct())


def test_hourly_watermark_drops_only_late_rows(spark, scratch):
    # Made-up ratings: hour 0 and hour 5 arrive first; a row for hour 0 arrives after
    # the watermark has passed hour 0 and is dropped; a row for hour 5 is still on time.
    folder = os.path.join(scratch, "arrived")
    os.makedirs(folder)
    schema = "user_id bigint, movie_id bigint, rating double, ts bigint, shard string"
    batches = [
        [(1, 1, 4.0, 60, "a"), (2, 1, 2.0, 5 * 3600 + 10, "a")],
        [(3, 1, 5.0, 120, "a"), (4, 1, 3.0, 5 * 3600 + 20, "a"), (5, 1, 1.0, 30 * 3600, "a")],
    ]
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).toPandas().to_parquet(os.path.join(folder, f"b{i}.parquet"))
        stream = table_stream(spark, folder, max_files_per_trigger=1)
        J.start_append(J.hourly_ratings_watermarked(stream, "2 hours"), out, ckpt).awaitTermination()
    got = {(r.hour_start.hour, r.n_ratings, r.avg_rating) for r in spark.read.parquet(out).collect()}
    assert got == {(0, 1, 4.0), (5, 2, 2.5)}


def test_continuous_trigger_picks_up_new_files(spark, scratch):
    root = data_path("odd")
    files = split_table(os.path.join(root, "order_items.parquet"), os.path.join(scratch, "in"), 2)
    arrived = os.path.join(scratch, "arrived")
    os.makedirs(arrived)
    os.rename(files[0], os.path.join(arrived, os.path.basename(files[0])))
    folders = J.StreamFolders(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    query, tbl = J.start_keyed(S.seller_revenue(table_stream(spark, arrived)), ["seller_id"], folders,
                               processing_time="1 second")
    try:
        query.processAllAvailable()
        os.rename(files[1], os.path.join(arrived, os.path.basename(files[1])))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(tbl.read_current(spark), S.seller_revenue(Tables(spark, root).order_items))


def test_compaction_snapshot_lets_readers_skip_old_batches(spark, scratch):
    root = data_path("odd")
    files = split_table(os.path.join(root, "movie_ratings.parquet"), os.path.join(scratch, "in"), 5)
    arrived = os.path.join(scratch, "arrived")
    os.makedirs(arrived)
    folders = J.StreamFolders(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))

    def run():
        stream = table_stream(spark, arrived, max_files_per_trigger=1)
        query, tbl = J.start_keyed(J.movie_rating_stats(stream), ["movie_id"], folders)
        query.awaitTermination()
        return tbl

    for f in files[:3]:
        os.rename(f, os.path.join(arrived, os.path.basename(f)))
    tbl = run()
    before = bag(tbl.read_current(spark))
    upto = tbl.compact(spark, folders.checkpoint)
    assert upto is not None and tbl.latest_snapshot(spark) == upto
    assert bag(tbl.read_current(spark)) == before
    for f in files[3:]:
        os.rename(f, os.path.join(arrived, os.path.basename(f)))
    tbl = run()
    current = tbl.read_current(spark)
    plan = current._jdf.queryExecution().executedPlan().toString()
    pruned = [line for line in plan.splitlines() if "PartitionFilters" in line and "batch_id" in line]
    assert pruned and all(f"> {upto}" in line for line in pruned)
    want = R.movie_rating_summary(Tables(spark, root).movie_ratings, Tables(spark, root).movies)
    assert_same_rows(current, want.select("movie_id", "n_ratings", "avg_rating"))
    assert tbl.compact(spark, folders.checkpoint) > upto
    assert_same_rows(tbl.read_current(spark), want.select("movie_id", "n_ratings", "avg_rating"))


def test_byte_limit_splits_a_backlog_into_batches(spark, scratch):
    root = data_path("odd")
    folder = os.path.join(scratch, "arrived")
    split_table(os.path.join(root, "order_items.parquet"), folder, 4)
    size = max(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder))
    folders = J.StreamFolders(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    stream = table_stream(spark, folder, max_bytes_per_trigger=size)
    query, tbl = J.start_keyed(S.seller_revenue(stream), ["seller_id"], folders)
    query.awaitTermination()
    batches = [c for c in os.listdir(os.path.join(folders.checkpoint, "commits")) if c.isdigit()]
    assert len(batches) >= 2
    assert_same_rows(tbl.read_current(spark), S.seller_revenue(Tables(spark, root).order_items))


def test_late_line_alerts_survive_a_restart(spark, scratch):
    """Orders arrive before, with and after their lines; a second run resumes the first."""
    root = data_path("sf0.001")
    tables = Tables(spark, root)
    folders = J.StreamFolders(os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    for half in (0, 1):
        streams = []
        for name, column in (("order_items", "seller_id"), ("shop_orders", "order_id")):
            path = os.path.join(scratch, f"{name}.parquet")
            part = tables.read(name).where(F.pmod(F.hash(column), F.lit(2)) == half)
            part.unionByName(part.limit(20)).coalesce(1).write.mode("append").parquet(path)
            streams.append(J.table_stream(spark, path, 1))
        alerts = J.late_line_alerts(*streams)
        J.start_append(alerts, folders.output, folders.checkpoint).awaitTermination()
    assert_same(J.read_appended(spark, folders.output, alerts.schema), duck(root), JQ.LATE_LINE_ALERTS)
