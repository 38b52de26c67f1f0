import json
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.plans import models as M
from tessera.plans import shop as S
from tessera.sources.tables import Tables

from .conftest import data_path


def test_sentiment_classifier_held_out_accuracy(spark, scratch):
    reviews = Tables(spark, data_path("sf0.01")).hotel_reviews
    model_path, metrics_path = os.path.join(scratch, "model"), os.path.join(scratch, "metrics")
    pred = M.review_sentiment_classifier(reviews, model_path, metrics_path).cache()
    assert pred.schema.simpleString() == "struct<id:bigint,label:string,predicted:string,p_positive:double>"
    rows = pred.collect()
    assert rows and all(0.0 <= r.p_positive <= 1.0 for r in rows)
    assert all((r.predicted == "positive") == (r.p_positive >= 0.5) for r in rows)
    acc = sum(r.label == r.predicted for r in rows) / len(rows)
    assert acc >= 0.75
    metrics = [json.loads(line) for f in os.listdir(metrics_path) if f.endswith(".json")
               for line in open(os.path.join(metrics_path, f))]
    assert metrics[0]["n_examples"] == len(rows) and abs(metrics[0]["accuracy"] - acc) < 1e-9
    # The saved model labels the same examples the same way.
    loaded = PipelineModel.load(model_path)
    test = M.sentiment_examples(reviews).where(~M.in_sample("id", 0.8))
    again = {(r.id, r.label, r.predicted) for r in M.label_reviews(loaded, test).collect()}
    assert again == {(r.id, r.label, r.predicted) for r in rows}


def test_sentiment_split_keeps_ids_together(spark):
    reviews = Tables(spark, data_path("odd")).hotel_reviews
    ex = M.sentiment_examples(reviews).withColumn("train", M.in_sample("id", 0.8))
    sides = ex.groupBy("id").agg(F.countDistinct("train").alias("n")).where("n > 1")
    assert sides.count() == 0
    share = ex.select(F.avg(F.col("train").cast("double"))).first()[0]
    assert 0.6 < share < 0.95


def test_factorization_recovers_low_rank_ratings(spark):
    # Made-up ratings from a rank-2 model: user u likes movie m by a[u] . b[m].
    rng = np.random.default_rng(7)
    a, b = rng.uniform(0.5, 1.5, (60, 2)), rng.uniform(0.5, 1.5, (40, 2))
    rows = [(u, 1000 + m, float(a[u] @ b[m]), 0, "s") for u in range(60) for m in range(40) if rng.random() < 0.6]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint, shard string")
    pred = M.rating_matrix_factorization(ratings, rank=2, max_iter=15, reg=0.01)
    err = M.prediction_error(pred).first()
    held_out = M.rating_pairs(ratings).where(M.in_sample(F.struct("user_id", "movie_id"), 0.2)).count()
    assert err.n_pairs == held_out > 0
    assert err.rmse < 0.15


def test_factorization_predicts_every_held_out_pair(spark):
    ratings = Tables(spark, data_path("odd")).movie_ratings
    pred = M.rating_matrix_factorization(ratings).cache()
    held_out = M.rating_pairs(ratings).where(M.in_sample(F.struct("user_id", "movie_id"), 0.2)).count()
    assert pred.count() == held_out
    assert pred.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0


@pytest.mark.parametrize("k", [3, 10])
def test_recommendations_match_brute_force(spark, k):
    ratings = Tables(spark, data_path("odd")).movie_ratings
    pairs = M.rating_pairs(ratings).cache()
    model = M.fit_rating_factors(pairs, rank=4, max_iter=5)
    got = {}
    for r in M.recommend_unrated(model, pairs, k).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.movie_id))
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    rated = {}
    for r in pairs.select("user_id", "movie_id").collect():
        rated.setdefault(r.user_id, set()).add(r.movie_id)
    ids = sorted(items)
    mat = np.stack([items[i] for i in ids]).astype(np.float32)
    for u, vec in users.items():
        scores = mat @ vec.astype(np.float32)
        cand = sorted((-s, m) for s, m in zip(scores, ids) if m not in rated.get(u, set()))
        want = [m for _, m in cand[:k]]
        have = [m for _, m in sorted(got.get(u, []))]
        assert len(have) == len(want)
        # Scores equal to float precision may swap places; compare the score sets.
        want_scores = sorted(float(-s) for s, _ in cand[:k])
        have_scores = sorted(float(mat[ids.index(m)] @ vec) for m in have)
        assert np.allclose(have_scores, want_scores, atol=1e-3)
        assert not set(have) & rated.get(u, set())


@pytest.mark.parametrize("users_per_task, movies_per_task", [(1 << 15, 1 << 18), (40, 30)])
def test_heavy_raters_get_no_more_candidates(spark, users_per_task, movies_per_task):
    # Made-up ratings: the first user rated all movies but three.
    pick = np.random.default_rng(4)
    rows = [(u, m, float(pick.integers(1, 6))) for u in range(100) for m in range(120) if (m > 2 if u == 0 else pick.random() < 0.2)]
    pairs = spark.createDataFrame(rows, "user_id int, movie_id int, rating double").cache()
    model = M.fit_rating_factors(pairs, rank=3, max_iter=2)
    blocks = -(-model.itemFactors.count() // movies_per_task)
    assert M._best_of_blocks(model, pairs, 5, users_per_task, movies_per_task).count() <= 100 * 5 * blocks
    got = M.recommend_unrated(model, pairs, 5, users_per_task, movies_per_task).collect()
    rated, x, y = {r[:2] for r in rows}, *({r.id: np.array(r.features) for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    for u in range(100):
        want = sorted((x[u] @ y[m] for m in y if (u, m) not in rated), reverse=True)[:5]
        mine = sorted((r for r in got if r.user_id == u), key=lambda r: r.rank)
        assert np.allclose([r.score for r in mine], want, atol=1e-4) and not {(u, r.movie_id) for r in mine} & rated


def test_kmeans_segments_cover_every_customer(spark):
    t = Tables(spark, data_path("sf0.01"))
    seg = M.customer_kmeans_segments(t.shop_orders, t.order_items, k=4).cache()
    feats = S.customer_order_features(t.shop_orders, t.order_items)
    assert seg.count() == feats.count() == seg.select("customer_trx_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))
    assert seg.select("customer_trx_id", "n_orders").subtract(feats.select("customer_trx_id", "n_orders")).count() == 0


def test_ids_beyond_32_bits_are_mapped_and_restored(spark):
    # Made-up ratings whose user and movie ids do not fit in 32 bits.
    rng = np.random.default_rng(11)
    a, b = rng.uniform(0.5, 1.5, (30, 2)), rng.uniform(0.5, 1.5, (20, 2))
    big_u, big_m = 10 ** 12, 5 * 10 ** 11
    rows = [(big_u + u, big_m + m, float(a[u] @ b[m]), 0, "s")
            for u in range(30) for m in range(20) if rng.random() < 0.7]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint, shard string")
    codec = M.IdCodec.fit(ratings, "user_id")
    assert codec.table is not None
    assert sorted(r.user_id for r in codec.decode(codec.encode(ratings)).select("user_id").distinct().collect()) == \
        sorted({r[0] for r in rows})
    pred = M.rating_matrix_factorization(ratings, rank=2, max_iter=15, reg=0.01).cache()
    assert pred.schema["user_id"].dataType.simpleString() == "bigint"
    assert pred.where(pred.user_id < big_u).count() == 0 and pred.count() > 0
    assert M.prediction_error(pred).first().rmse < 0.2
    movies = spark.createDataFrame([(big_m + m, f"Movie {m} (2001)", "Drama", 1) for m in range(20)],
                                   "movie_id bigint, title string, genres string, line_no bigint")
    recs = M.movie_recommendations_top_k(ratings, movies, k=3).collect()
    rated = {(r[0], r[1]) for r in rows}
    assert recs and all(r.movie_id >= big_m and (r.user_id, r.movie_id) not in rated for r in recs)
    assert all(r.title.startswith("Movie") for r in recs)
