"""Learned models over the ratings, review and shop tables, trained with Spark MLlib.

- ``review_sentiment_classifier``: positive versus negative from review text.  Tokens
  come from the same tokenizer as the word counts; features are hashed term
  frequencies (no vocabulary is built on the driver) weighted by IDF; the classifier
  is logistic regression.
- ``rating_matrix_factorization``: user and movie factors by alternating least
  squares (partitioned into blocks; all ratings of one movie are in one block), used to
  predict held-out ratings.
- ``movie_recommendations_top_k``: the k best-scored movies a user has not rated.
- ``customer_kmeans_segments``: k-means over standardized customer features.

Train/test splits hash the example key with a seed, so they are random yet identical
on every run and independent of partitioning, and all rows of one key stay on the
same side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import tokenize_default
from tessera.operators.ranking import global_rank, top_k_per_group
from tessera.plans import ratings as R
from tessera.plans import reviews as V
from tessera.plans import shop as S
from tessera.session import checkpoint_root, scratch_path
from tessera.sources.tables import Tables

SEED = 42
SPLIT_BUCKETS = 10_000


def in_sample(key: Column | str, fraction: float, seed: int = SEED) -> Column:
    """True for a seeded pseudo-random ``fraction`` of key values (all rows of a key
    fall on the same side)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k, F.lit(seed)), F.lit(SPLIT_BUCKETS)) < F.lit(int(fraction * SPLIT_BUCKETS))


# ---------------------------------------------------------------------------
# review sentiment


def sentiment_examples(reviews: DataFrame) -> DataFrame:
    """Distinct (id, review, sentiment) with an id and a sentiment of exactly
    'positive' or 'negative'; ``label`` is 1.0 for positive."""
    labelled = reviews.where(F.col("id").isNotNull() & F.col("sentiment").isin(V.POSITIVE, V.NEGATIVE))
    return labelled.select("id", "review", "sentiment").distinct().withColumn(
        "label", (F.col("sentiment") == V.POSITIVE).cast("double")
    ).withColumn("tokens", F.coalesce(tokenize_default("review"), F.array().cast("array<string>")))


def sentiment_pipeline(
    num_features: int = 1 << 16, min_doc_freq: int = 5, reg: float = 0.02, l1_share: float = 0.5, max_iter: int = 100,
) -> Pipeline:
    """Token presence (binary, hashed) weighted by IDF, where tokens in fewer than
    ``min_doc_freq`` training reviews get weight 0, then elastic-net logistic
    regression, whose L1 part keeps the few sentiment-bearing words.

    Every iteration sums a dense gradient of ``num_features`` values per task, so the
    hashed space is kept at 2^16: larger spaces gave the same held-out accuracy here
    at over twice the training time."""
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features, binary=True),
        IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
        LogisticRegression(
            featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=l1_share, maxIter=max_iter
        ),
    ])


def label_reviews(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """id, label (true sentiment), predicted, p_positive for each example."""
    scored = model.transform(examples)
    p = vector_to_array("probability")[1]
    return scored.select(
        "id",
        F.col("sentiment").alias("label"),
        F.when(p >= 0.5, F.lit(V.POSITIVE)).otherwise(F.lit(V.NEGATIVE)).alias("predicted"),
        p.alias("p_positive"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: n_examples and the share predicted right."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"),
    )


def review_sentiment_classifier(
    reviews: DataFrame,
    model_path: str | None = None,
    metrics_path: str | None = None,
    train_fraction: float = 0.8,
    seed: int = SEED,
) -> DataFrame:
    """Train on the text of a seeded 80% of review ids and label the other 20%.

    The fitted pipeline is saved to ``model_path`` and the test accuracy written to
    ``metrics_path`` (JSON) when given."""
    examples = sentiment_examples(reviews).withColumn("_train", in_sample("id", train_fraction, seed))
    model = sentiment_pipeline().fit(examples.where("_train"))
    if model_path:
        model.write().save(model_path)
    predictions = label_reviews(model, examples.where(~F.col("_train")))
    if metrics_path:
        accuracy(predictions).write.mode("errorifexists").json(metrics_path)
    return predictions


# ---------------------------------------------------------------------------
# rating factors


INT32_MIN, INT32_MAX = -(1 << 31), (1 << 31) - 1


class IdCodec:
    """Maps an id column to the 32-bit ids that ALS accepts, and back.

    When every id already fits, ids are only cast.  Otherwise each distinct id gets
    its position in id order, computed with the distributed ``global_rank`` (range
    partitioning plus per-partition offsets, never a single-partition window), and
    the mapping is applied and reversed with joins."""

    def __init__(self, col: str, table: DataFrame | None):
        self.col = col
        self.table = table

    @classmethod
    def fit(cls, df: DataFrame, col: str) -> IdCodec:
        lo, hi = df.agg(F.min(col), F.max(col)).first()
        if lo is None or (lo >= INT32_MIN and hi <= INT32_MAX):
            return cls(col, None)
        ranked = global_rank(df.select(col).distinct(), [F.col(col).asc()], "_code")
        return cls(col, ranked.select(col, (F.col("_code") - 1).cast("int").alias("_code")))

    def encode(self, df: DataFrame) -> DataFrame:
        if self.table is None:
            return df.withColumn(self.col, F.col(self.col).cast("int"))
        coded = df.join(self.table, self.col).drop(self.col).withColumnRenamed("_code", self.col)
        return coded.select(*df.columns)

    def decode(self, df: DataFrame) -> DataFrame:
        if self.table is None:
            return df.withColumn(self.col, F.col(self.col).cast("bigint"))
        plain = df.withColumnRenamed(self.col, "_code").join(self.table, "_code").drop("_code")
        return plain.select(*df.columns)


def rating_pairs(ratings: DataFrame) -> DataFrame:
    """One row per rated (user, movie): the mean of its non-null ratings and their count."""
    return R.rated(ratings).groupBy("user_id", "movie_id").agg(
        F.avg("rating").alias("rating"), F.count("rating").alias("n_rows")
    )


def _als(spark: SparkSession, rank: int, max_iter: int, reg: float, seed: int, blocks: int | None) -> ALS:
    checkpoint_root(spark)
    n_blocks = blocks or max(2, spark.sparkContext.defaultParallelism)
    return ALS(
        userCol="user_id", itemCol="movie_id", ratingCol="rating", rank=rank, maxIter=max_iter,
        regParam=reg, seed=seed, numUserBlocks=n_blocks, numItemBlocks=n_blocks,
        coldStartStrategy="nan", checkpointInterval=5,
    )


def fit_rating_factors(
    pairs: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = SEED,
    blocks: int | None = None,
) -> ALSModel:
    return _als(pairs.sparkSession, rank, max_iter, reg, seed, blocks).fit(pairs)


def rating_matrix_factorization(
    ratings: DataFrame,
    test_fraction: float = 0.2,
    seed: int = SEED,
    rank: int = 10,
    max_iter: int = 10,
    reg: float = 0.1,
    model_path: str | None = None,
) -> DataFrame:
    """Predict held-out ratings from factors learned on the rest.

    Held out: a seeded ``test_fraction`` of (user, movie) pairs.  One row per held-out
    pair: user_id, movie_id, rating (its mean rating), prediction, and ``from_factors``
    (false when the user or movie had no training rating; the prediction is then the
    training mean, so every held-out pair gets a prediction)."""
    pairs = rating_pairs(ratings).withColumn(
        "_test", in_sample(F.struct("user_id", "movie_id"), test_fraction, seed)
    )
    users, movies = IdCodec.fit(pairs, "user_id"), IdCodec.fit(pairs, "movie_id")
    coded = movies.encode(users.encode(pairs))
    train = coded.where(~F.col("_test"))
    model = fit_rating_factors(train, rank, max_iter, reg, seed)
    if model_path:
        model.write().save(model_path)
    mean = train.agg(F.avg("rating")).first()[0]
    scored = model.transform(coded.where("_test"))
    known = ~F.isnan("prediction")
    result = scored.select(
        "user_id", "movie_id", "rating",
        F.when(known, F.col("prediction").cast("double")).otherwise(F.lit(mean)).alias("prediction"),
        known.alias("from_factors"),
    )
    return movies.decode(users.decode(result))


def prediction_error(predictions: DataFrame) -> DataFrame:
    """One row: n_pairs, rmse and mae of the predictions."""
    err = F.col("prediction") - F.col("rating")
    return predictions.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def recommend_unrated(
    model: ALSModel, pairs: DataFrame, k: int, users_per_task: int = 1 << 15, movies_per_task: int = 1 << 18,
) -> DataFrame:
    """Exact top-k movies per user among movies with factors that the user has not rated.

    Users and movies are dealt into blocks, and a task finds the best k movies of one block
    for the users of another.  It knows what they rated there, so no more than k rows per
    user leave it, however much a user rated."""
    top = _best_of_blocks(model, pairs, k, users_per_task, movies_per_task)
    return top_k_per_group(top, "user_id", [F.col("score").desc(), F.col("movie_id").asc()], k)


def _best_of_blocks(model: ALSModel, pairs: DataFrame, k: int, users_per_task: int, movies_per_task: int) -> DataFrame:
    n_users = -(-model.userFactors.count() // users_per_task) or 1
    n_movies = -(-model.itemFactors.count() // movies_per_task) or 1
    user_block = F.pmod(F.hash("user_id"), F.lit(n_users)).alias("users")
    movie_block = F.pmod(F.hash("movie_id"), F.lit(n_movies)).alias("movies")
    every = {name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name) for name, n in (("users", n_users), ("movies", n_movies))}

    rated = pairs.groupBy("user_id", movie_block).agg(F.collect_list("movie_id").alias("rated"))
    users = model.userFactors.withColumnRenamed("id", "user_id").join(pairs.select("user_id").distinct(), "user_id", "left_semi")
    users = users.select("user_id", "features", user_block, every["movies"]).join(rated, ["user_id", "movies"], "left")
    users = users.withColumn("rated", F.coalesce("rated", F.array().cast("array<int>")))
    movies = model.itemFactors.withColumnRenamed("id", "movie_id").select("movie_id", "features", movie_block, every["users"])

    def best(users: pa.Table, movies: pa.Table) -> pa.Table:
        return _best_unrated(users.combine_chunks(), movies.combine_chunks(), k)

    return users.groupBy("users", "movies").cogroup(movies.groupBy("users", "movies")).applyInArrow(
        best, "user_id int, movie_id int, score double")


def _best_unrated(users: pa.Table, movies: pa.Table, k: int, users_at_once: int = 512, movies_at_once: int = 4096) -> pa.Table:
    """The k best unrated movies of each user, ties to the smaller id.

    Movies come by falling length of their factors.  A score is at most the product of both
    lengths, so a user is done once that can't reach the k-th best score so far."""
    found = [pa.table({"user_id": pa.array([], pa.int32()), "movie_id": pa.array([], pa.int32()), "score": pa.array([], pa.float64())})]
    if not users.num_rows or not movies.num_rows:
        return found[0]

    def column(table: pa.Table, name: str) -> pa.Array:
        return pa.concat_arrays(table[name].chunks)

    def factors(table: pa.Table) -> np.ndarray:
        return column(table, "features").flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)

    ids, y = column(movies, "movie_id").to_numpy(), factors(movies)
    length = np.linalg.norm(y, axis=1)
    order = np.argsort(-length, kind="stable")
    ids, y, length = ids[order], np.ascontiguousarray(y[order]), length[order]
    by_id = np.argsort(ids)

    for start in range(0, users.num_rows, users_at_once):
        part = users.slice(start, users_at_once)
        names, x, lists = column(part, "user_id").to_numpy(), factors(part), column(part, "rated")
        reach = np.linalg.norm(x, axis=1) * (1 + 1e-5)
        # Rated movies as places in ``ids``, in that order.
        owner, seen = lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()
        place = by_id[np.minimum(np.searchsorted(ids, seen, sorter=by_id), len(ids) - 1)]
        owner, place = owner[ids[place] == seen], place[ids[place] == seen]
        order = np.argsort(place)
        owner, place = owner[order], place[order]

        row, col, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
        kth = np.full(len(x), -np.inf, np.float32)
        for first in range(0, len(ids), movies_at_once):
            active = np.flatnonzero(reach * length[first] >= kth)
            if not len(active):
                break
            scores = x[active] @ y[first : first + movies_at_once].T
            a, b = np.searchsorted(place, [first, first + movies_at_once])
            mine = np.searchsorted(active, owner[a:b])
            known = active[np.minimum(mine, len(active) - 1)] == owner[a:b]
            scores[mine[known], place[a:b][known] - first] = -np.inf
            better = scores.max(axis=1) >= kth[active]
            active, scores = active[better], scores[better]
            new = np.flatnonzero(kth[active] == -np.inf)
            if scores.shape[1] > k and len(new):
                kth[active[new]] = np.partition(scores[new], -k, axis=1)[:, -k]
            r, c = np.nonzero((scores >= kth[active, None]) & (scores > -np.inf))
            row, col, score = np.append(row, active[r]), np.append(col, c + first), np.append(score, scores[r, c])
            order = np.lexsort((ids[col], -score, row))
            row, col, score = row[order], col[order], score[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            kth[row[rank == k - 1]] = score[rank == k - 1]
            row, col, score = row[rank < k], col[rank < k], score[rank < k]
        found.append(pa.table({"user_id": names[row], "movie_id": ids[col], "score": score.astype(float)}))
    return pa.concat_tables(found)


def movie_recommendations_top_k(
    ratings: DataFrame, movies: DataFrame, k: int = 10, seed: int = SEED, rank: int = 10, max_iter: int = 10,
) -> DataFrame:
    """user_id, rank, movie_id, title, score: the k best-scored unrated movies per user."""
    pairs = rating_pairs(ratings)
    users, movies_ids = IdCodec.fit(pairs, "user_id"), IdCodec.fit(pairs, "movie_id")
    coded = movies_ids.encode(users.encode(pairs))
    model = fit_rating_factors(coded, rank=rank, max_iter=max_iter, seed=seed)
    top = movies_ids.decode(users.decode(recommend_unrated(model, coded, k)))
    titles = R.movie_listings(movies).select("movie_id", "title")
    return top.join(titles, "movie_id", "left").select(
        "user_id", "rank", "movie_id", F.coalesce("title", F.lit(R.UNKNOWN)).alias("title"), "score",
    )


# ---------------------------------------------------------------------------
# customer clusters


def customer_kmeans_segments(orders: DataFrame, items: DataFrame, k: int = 4, seed: int = SEED) -> DataFrame:
    """Cluster customers on log order count, log mean order value and purchase rate
    (1 / (1 + mean days between purchases); 0 for a single order), standardized.

    Columns: customer_trx_id, n_orders, avg_order_value, avg_days_between, segment
    (cluster number 0..k-1)."""
    f = S.customer_order_features(orders, items)
    feats = f.select(
        "*",
        F.log1p("n_orders").alias("_f_orders"),
        F.log1p(F.greatest(F.col("avg_order_value"), F.lit(0.0))).alias("_f_value"),
        F.coalesce(F.lit(1.0) / (F.lit(1.0) + F.col("avg_days_between")), F.lit(0.0)).alias("_f_rate"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_f_orders", "_f_value", "_f_rate"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=30),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "customer_trx_id", "n_orders", "avg_order_value", "avg_days_between", F.col("segment").cast("int")
    )


# ---------------------------------------------------------------------------
# jobs over a data folder


def review_sentiment_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_path(spark, "review-sentiment")
    return review_sentiment_classifier(
        Tables(spark, root).hotel_reviews, model_path=f"{run}/model", metrics_path=f"{run}/metrics"
    )


def rating_matrix_factorization_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_matrix_factorization(Tables(spark, root).movie_ratings)


def movie_recommendations_top_k_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return movie_recommendations_top_k(t.movie_ratings, t.movies)


def customer_kmeans_segments_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_kmeans_segments(t.shop_orders, t.order_items)

