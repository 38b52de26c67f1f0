"""Movie scores without the habits of harsh and generous raters.

A rating is explained as overall mean + user offset + movie offset.  The offsets minimise
the squared errors plus a penalty on squared offsets, which has one solution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.ratings import rated
from tessera.session import stored
from tessera.sources.tables import Tables

TOLERANCE = 1e-5


def rater_adjusted_movie_scores(ratings: DataFrame, penalty: float = 5.0, tolerance: float = TOLERANCE) -> DataFrame:
    """movie_id, n_ratings, avg_rating and adjusted_score (overall mean + movie offset).

    User offsets follow from movie offsets, which leaves linear equations for the movies
    alone.  They are solved by conjugate gradients: a step sums over the ratings of each
    user and then of each movie, combined before every shuffle, and stores one small row
    per movie.  The steps end when the remaining error, at its typical size over all
    movies, is below ``tolerance``; few are needed, however much data there is.
    """
    rows = rated(ratings).select("user_id", "movie_id", "rating")
    mean = rows.agg(F.avg("rating")).first()[0] or 0.0
    pairs = stored(rows.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(mean)).alias("d")), "rating-pairs")
    users = stored(pairs.groupBy("user_id").agg(
        (F.sum("n") + F.lit(penalty)).alias("weight"), F.sum("d").alias("d")), "rater-totals")

    def carried(per_pair: DataFrame) -> DataFrame:
        """Per movie, the sum over its ratings of user offsets, each the user's total ``value``
        over their weight."""
        offsets = per_pair.groupBy("user_id").agg(F.sum("value").alias("value")).join(users.select("user_id", "weight"), "user_id")
        offsets = offsets.select("user_id", (F.col("value") / F.col("weight")).alias("offset"))
        return pairs.join(offsets, "user_id").groupBy("movie_id").agg(F.sum(F.col("n") * F.col("offset")).alias("carried"))

    totals = pairs.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
    start = totals.join(carried(pairs.select("user_id", F.col("d").alias("value"))), "movie_id")
    left = F.col("d") - F.col("carried")
    weight = F.col("n") + F.lit(penalty)
    state = stored(start.select("movie_id", "n", "d", F.lit(0.0).alias("x"), left.alias("r"), (left / weight).alias("p")), "movie-offsets")
    error, movies = state.agg(F.sum(F.col("r") * F.col("r") / weight), F.count(F.lit(1))).first()
    while movies and error > tolerance**2 * movies:
        step = pairs.join(state.select("movie_id", "p"), "movie_id").select("user_id", (F.col("n") * F.col("p")).alias("value"))
        moved = stored(state.join(carried(step), "movie_id").withColumn("q", weight * F.col("p") - F.col("carried")), "movie-steps")
        length = error / moved.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        rest = F.col("r") - F.lit(length) * F.col("q")
        new_error = moved.agg(F.sum(rest * rest / weight)).first()[0]
        state = stored(moved.select(
            "movie_id", "n", "d", (F.col("x") + F.lit(length) * F.col("p")).alias("x"), rest.alias("r"),
            (rest / weight + F.lit(new_error / error) * F.col("p")).alias("p")), "movie-offsets")
        error = new_error
    return state.select(
        "movie_id", F.col("n").alias("n_ratings"), (F.lit(mean) + F.col("d") / F.col("n")).alias("avg_rating"),
        (F.lit(mean) + F.col("x")).alias("adjusted_score"),
    )


def rater_adjusted_movie_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return rater_adjusted_movie_scores(Tables(spark, root).movie_ratings)
