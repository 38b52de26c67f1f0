"""Movie-rating analyses.

Inputs: ``movie_ratings`` (user_id, movie_id, rating, ts, shard), ``movies`` (movie_id,
title, genres, line_no), ``viewers`` (user_id, gender, age, occupation_id, zip) and
``occupations`` (occupation_id, occupation).

Shared rules:

- a rating with a null value is ignored; repeated rows count each time; values are not
  range-checked;
- a movie listed twice is described by the listing with the larger ``line_no``; its
  title is trimmed; its genres are the ``|``-separated pieces, trimmed, without empties;
- a user listed twice (where one profile is needed) is described by the listing with
  the greatest age, then greatest gender text, nulls lowest.

Scale notes: every analysis aggregates ratings to the coarsest key it can (per movie,
per user, per (movie, band)) *before* joining labels, so the joins see one row per key
instead of one per rating, and the hot movie and the hot user are combined map-side.
Where raw ratings must meet user profiles (gender, age band), the ratings of users with
very many rows are joined against a broadcast of just those users' profiles, in place,
and only the other ratings are shuffled by user (``tessera.operators.skew``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import split_list
from tessera.functions.values import age_band_4, age_band_6, epoch_year, release_year
from tessera.operators.aggregates import merge_totals, partial_totals, pivot_totals
from tessera.operators.dedup import latest_per_key, preferred_per_key
from tessera.operators.graph import k_core
from tessera.operators.ranking import arg_max, top_k_per_group
from tessera.sources.sinks import write_table
from tessera.sources.tables import Tables

UNKNOWN = "Unknown"


# ---------------------------------------------------------------------------
# shared building blocks


def rated(ratings: DataFrame) -> DataFrame:
    """Ratings with a non-null value."""
    return ratings.where(F.col("rating").isNotNull())


def movie_listings(movies: DataFrame) -> DataFrame:
    """One row per movie_id from its latest listing: movie_id, title (trimmed),
    genre_list (null when the genres text is null)."""
    latest = latest_per_key(movies, "movie_id", "line_no", ["title", "genres"])
    return latest.select(
        "movie_id",
        F.trim("title").alias("title"),
        split_list("genres").alias("genre_list"),
    )


def preferred_viewers(viewers: DataFrame) -> DataFrame:
    """One profile per user_id: greatest age, then greatest gender text (nulls lowest)."""
    return preferred_per_key(viewers, "user_id", ["age", "gender"], ["age", "gender", "occupation_id", "zip"])


def per_movie_totals(ratings: DataFrame) -> DataFrame:
    """movie_id, total (sum of ratings), n (count) over non-null ratings."""
    return partial_totals(rated(ratings), "movie_id", "rating")


def _genres(listings: DataFrame) -> DataFrame:
    """movie_id, genre: one row per genre of each listed movie (null genres give none)."""
    return listings.select("movie_id", F.explode("genre_list").alias("genre"))


# ---------------------------------------------------------------------------
# catalogue


def movie_catalog_latest(movies: DataFrame) -> DataFrame:
    """One clean row per movie: latest listing, trimmed title, genre list (empty for a
    null genres text) and the release year of a final '(yyyy)' in the title."""
    listings = movie_listings(movies)
    return listings.select(
        "movie_id",
        "title",
        F.coalesce("genre_list", F.array().cast("array<string>")).alias("genres"),
        release_year("title").alias("release_year"),
    )


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Listed movies with no non-null rating, with their latest trimmed title."""
    rated_ids = rated(ratings).select("movie_id").distinct()
    return movie_listings(movies).join(rated_ids, "movie_id", "left_anti").select("movie_id", "title")


def unknown_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids that are not listed: rows (null ratings and repeats included) and
    distinct users."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users")
    )
    listed = movies.select("movie_id").distinct()
    return per_movie.join(listed, "movie_id", "left_anti")


# ---------------------------------------------------------------------------
# per movie


def movie_rating_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, title ('Unknown' if unlisted), total, n for every rated movie id."""
    totals = per_movie_totals(ratings)
    titles = movie_listings(movies).select("movie_id", "title")
    return totals.join(titles, "movie_id", "left").select(
        "movie_id", F.coalesce("title", F.lit(UNKNOWN)).alias("title"), "total", "n"
    )


def movie_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and number of ratings per rated movie id, labelled with its title.

    Grouped by id, never by title; unlisted ids are titled 'Unknown'; listed movies
    without ratings give no row.
    """
    t = movie_rating_totals(ratings, movies)
    return t.select(
        "movie_id", "title", (F.col("total") / F.col("n")).alias("avg_rating"), F.col("n").alias("n_ratings")
    )


def top_rated_movie(ratings: DataFrame, movies: DataFrame, min_ratings: int = 6) -> DataFrame:
    """The movie with the highest mean among those with at least ``min_ratings`` ratings
    (ties to the smaller id).  The winner is chosen before titles are attached, so an
    unlisted winner yields no row."""
    stats = rated(ratings).groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    winner = arg_max(
        stats.where(F.col("n_ratings") >= min_ratings),
        [F.col("avg_rating").desc(), F.col("movie_id").asc()],
    )
    titles = movie_listings(movies).select("movie_id", "title")
    return winner.join(titles, "movie_id", "inner").select("movie_id", "title", "n_ratings", "avg_rating")


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Number of ratings per (movie_id, rating value)."""
    return rated(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))


def rating_duplicates(ratings: DataFrame) -> DataFrame:
    """Rating rows occurring more than once (all five columns equal, nulls equal)."""
    cols = ["user_id", "movie_id", "rating", "ts", "shard"]
    return (
        ratings.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


# ---------------------------------------------------------------------------
# per genre


def genre_rating_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """genre, total, n where each rating counts once in each genre of its movie; ratings
    of unlisted movies or movies with null genres go to 'Unknown'."""
    totals = per_movie_totals(ratings)
    genres = movie_listings(movies).select("movie_id", "genre_list")
    labelled = totals.join(genres, "movie_id", "left").select(
        F.explode(F.coalesce("genre_list", F.array(F.lit(UNKNOWN)))).alias("genre"), "total", "n"
    )
    return merge_totals(labelled, "genre")


def genre_rating_weighted(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per genre, every rating weighted once in each genre of its movie."""
    t = genre_rating_totals(ratings, movies)
    return t.select("genre", (F.col("total") / F.col("n")).alias("avg_rating"), F.col("n").alias("n_ratings"))


def genre_rating_mean_of_means(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Unweighted mean per genre of the mean ratings of its rated, listed movies."""
    means = rated(ratings).groupBy("movie_id").agg(F.avg("rating").alias("movie_avg"))
    per_genre = means.join(_genres(movie_listings(movies)), "movie_id", "inner")
    return per_genre.groupBy("genre").agg(
        F.avg("movie_avg").alias("avg_rating"), F.count(F.lit(1)).alias("n_movies")
    )


def genre_year_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings count and mean per (genre, UTC year of the rating) over listed movies."""
    per_movie_year = (
        rated(ratings)
        .where(F.col("ts").isNotNull())
        .groupBy("movie_id", epoch_year("ts").alias("year"))
        .agg(F.sum("rating").alias("total"), F.count("rating").alias("n"))
    )
    per_genre = per_movie_year.join(_genres(movie_listings(movies)), "movie_id", "inner")
    return per_genre.groupBy("genre", "year").agg(
        F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("avg_rating")
    )


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = 6) -> DataFrame:
    """Per genre, the k listed movies with the highest mean among those with at least
    ``min_ratings`` ratings; ties by more ratings, then smaller id."""
    stats = (
        rated(ratings)
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings"))
        .where(F.col("n_ratings") >= min_ratings)
    )
    listings = movie_listings(movies)
    per_genre = stats.join(listings, "movie_id", "inner").select(
        F.explode("genre_list").alias("genre"), "movie_id", "title", "avg_rating", "n_ratings"
    )
    top = top_k_per_group(
        per_genre,
        "genre",
        [F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc()],
        k,
    )
    return top.select("genre", F.col("rank").cast("int"), "movie_id", "title", "avg_rating", "n_ratings")


def release_year_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings count and mean by release decade (from a final '(yyyy)' in the title)."""
    decades = (
        movie_listings(movies)
        .select("movie_id", release_year("title").alias("release_year"))
        .where(F.col("release_year").isNotNull())
        .select("movie_id", (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade"))
    )
    joined = per_movie_totals(ratings).join(decades, "movie_id", "inner")
    return joined.groupBy("decade").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("n").alias("n_ratings"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
    )


# ---------------------------------------------------------------------------
# per user profile


def movie_gender_totals(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, title, male/female totals and counts for movies with an M or F rating."""
    genders = (
        preferred_viewers(viewers)
        .select("user_id", F.upper(F.trim("gender")).alias("g"))
        .where(F.col("g").isin("M", "F"))
    )
    joined = rated(ratings).select("user_id", "movie_id", "rating").join(genders, "user_id")
    per_movie = pivot_totals(joined, "movie_id", F.col("g"), (("M", "male"), ("F", "female")), "rating")
    titles = movie_listings(movies).select("movie_id", "title")
    return per_movie.join(titles, "movie_id", "left").withColumn(
        "title", F.coalesce("title", F.lit(UNKNOWN))
    )


def movie_gender_wide(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie, mean rating by male and by female users side by side (0.0 for a side
    without ratings); genders are matched trimmed and case-insensitively."""
    t = movie_gender_totals(ratings, viewers, movies)

    def side(total: str, n: str) -> F.Column:
        return F.when(F.col(n) > 0, F.col(total) / F.col(n)).otherwise(F.lit(0.0))

    return t.select(
        "movie_id",
        "title",
        side("male_total", "male_n").alias("male_avg"),
        side("female_total", "female_n").alias("female_avg"),
    )


def movie_gender_long(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Mean rating per observed (movie, gender as written); every listing of a user
    pairs with each of its ratings."""
    genders = viewers.select("user_id", "gender")
    joined = rated(ratings).select("user_id", "movie_id", "rating").join(genders, "user_id")
    return joined.groupBy("movie_id", "gender").agg(F.avg("rating").alias("avg_rating"))


AGE_WIDE_COLUMNS = (("0-18", "avg_0_18"), ("18-35", "avg_18_35"), ("35-50", "avg_35_50"), ("50+", "avg_50_plus"))


def movie_age_totals(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, title and per-band total/count (four bands), keeping listed movies
    without ratings (full outer match)."""
    bands = preferred_viewers(viewers).select("user_id", age_band_4("age").alias("band"))
    joined = rated(ratings).select("user_id", "movie_id", "rating").join(bands, "user_id")
    per_movie = pivot_totals(joined, "movie_id", F.col("band"), AGE_WIDE_COLUMNS, "rating")
    titles = movie_listings(movies).select("movie_id", "title")
    return per_movie.join(titles, "movie_id", "full").withColumn("title", F.coalesce("title", F.lit(UNKNOWN)))


def movie_age_wide(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie, mean rating in the bands 0-18, 18-35, 35-50 and 50+ (null when empty),
    including listed movies that have no rating."""
    t = movie_age_totals(ratings, viewers, movies)
    cols = [
        F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_total") / F.col(f"{name}_n")).alias(name)
        for _, name in AGE_WIDE_COLUMNS
    ]
    return t.select("movie_id", "title", *cols)


def movie_age_long(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Mean rating per observed (movie, six-band age group); every listing of a user
    pairs with each of its ratings; null ages are dropped."""
    groups = viewers.where(F.col("age").isNotNull()).select("user_id", age_band_6("age").alias("age_group"))
    joined = rated(ratings).select("user_id", "movie_id", "rating").join(groups, "user_id")
    return joined.groupBy("movie_id", "age_group").agg(F.avg("rating").alias("avg_rating"))


def _per_user_totals(ratings: DataFrame) -> DataFrame:
    return rated(ratings).groupBy("user_id").agg(F.sum("rating").alias("total"), F.count("rating").alias("n"))


def occupation_ratings(ratings: DataFrame, viewers: DataFrame, occupations: DataFrame) -> DataFrame:
    """Number and mean of ratings per named occupation; every listing of a user counts."""
    per_user = _per_user_totals(ratings)
    listed = viewers.where(F.col("occupation_id").isNotNull()).select("user_id", "occupation_id")
    per_occ = (
        per_user.join(listed, "user_id", "inner")
        .groupBy("occupation_id")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    )
    named = per_occ.join(occupations.select("occupation_id", "occupation"), "occupation_id", "inner")
    return named.select("occupation", F.col("n").alias("n_ratings"), (F.col("total") / F.col("n")).alias("avg_rating"))


def occupation_gender_ratings(ratings: DataFrame, viewers: DataFrame, occupations: DataFrame) -> DataFrame:
    """Ratings count and mean per (occupation, gender trimmed and upper-cased), one
    profile per user."""
    profiles = preferred_viewers(viewers).select(
        "user_id", "occupation_id", F.upper(F.trim("gender")).alias("gender")
    )
    named = profiles.join(occupations.select("occupation_id", "occupation"), "occupation_id", "inner")
    joined = _per_user_totals(ratings).join(named, "user_id", "inner")
    return joined.groupBy("occupation", "gender").agg(
        F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("avg_rating")
    )


def age_band_genre_ratings(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per (six-band age group, genre), one profile per user, listed movies."""
    groups = (
        preferred_viewers(viewers)
        .where(F.col("age").isNotNull())
        .select("user_id", age_band_6("age").alias("age_group"))
    )
    per_movie_group = (
        rated(ratings).select("user_id", "movie_id", "rating").join(groups, "user_id")
        .groupBy("movie_id", "age_group")
        .agg(F.sum("rating").alias("total"), F.count("rating").alias("n"))
    )
    per_genre = per_movie_group.join(_genres(movie_listings(movies)), "movie_id", "inner")
    return per_genre.groupBy("age_group", "genre").agg(
        F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("avg_rating")
    )


def user_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per user: ratings given, distinct movies, mean rating, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count("rating").alias("n_ratings"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.timestamp_seconds(F.min("ts")).alias("first_ts"),
        F.timestamp_seconds(F.max("ts")).alias("last_ts"),
    )


# ---------------------------------------------------------------------------
# time


def yearly_ratings(ratings: DataFrame) -> DataFrame:
    """Number and mean of ratings per UTC calendar year of the rating time."""
    return (
        rated(ratings)
        .where(F.col("ts").isNotNull())
        .groupBy(epoch_year("ts").alias("year"))
        .agg(F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    )


# ---------------------------------------------------------------------------
# graph


def ratings_k_core(ratings: DataFrame, min_user: int = 5, min_movie: int = 5) -> DataFrame:
    """Distinct (user, movie) pairs left after repeatedly dropping users with fewer than
    ``min_user`` movies and movies with fewer than ``min_movie`` users; n_rows is the
    pair's number of non-null rating rows."""
    pairs = rated(ratings).groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return k_core(pairs, "user_id", "movie_id", min_user, min_movie)


# ---------------------------------------------------------------------------
# writers


def write_movie_catalog(movies: DataFrame, path: str) -> None:
    """Write the clean catalogue, replacing an earlier one, so a rerun over the same
    listings leaves the same table."""
    write_table(movie_catalog_latest(movies), path, mode="overwrite")


def write_ratings_k_core(ratings: DataFrame, path: str, min_user: int = 5, min_movie: int = 5) -> None:
    """Write the k-core pairs as a Parquet table."""
    write_table(ratings_k_core(ratings, min_user, min_movie), path, mode="errorifexists")


# ---------------------------------------------------------------------------
# jobs over a data folder


def movie_rating_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return movie_rating_summary(t.movie_ratings, t.movies)


def top_rated_movie_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_rated_movie(t.movie_ratings, t.movies)


def genre_rating_weighted_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return genre_rating_weighted(t.movie_ratings, t.movies)


def genre_rating_mean_of_means_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return genre_rating_mean_of_means(t.movie_ratings, t.movies)


def movie_gender_wide_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return movie_gender_wide(t.movie_ratings, t.viewers, t.movies)


def movie_gender_long_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return movie_gender_long(t.movie_ratings, t.viewers)


def movie_age_wide_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return movie_age_wide(t.movie_ratings, t.viewers, t.movies)


def movie_age_long_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return movie_age_long(t.movie_ratings, t.viewers)


def occupation_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return occupation_ratings(t.movie_ratings, t.viewers, t.occupations)


def yearly_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly_ratings(Tables(spark, root).movie_ratings)


def movie_catalog_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return movie_catalog_latest(Tables(spark, root).movies)


def genre_year_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return genre_year_ratings(t.movie_ratings, t.movies)


def occupation_gender_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return occupation_gender_ratings(t.movie_ratings, t.viewers, t.occupations)


def user_rating_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return user_rating_activity(Tables(spark, root).movie_ratings)


def movie_rating_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return movie_rating_histogram(Tables(spark, root).movie_ratings)


def top_movies_per_genre_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_movies_per_genre(t.movie_ratings, t.movies)


def rating_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_duplicates(Tables(spark, root).movie_ratings)


def unknown_movie_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unknown_movie_ratings(t.movie_ratings, t.movies)


def unrated_movies_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unrated_movies(t.movies, t.movie_ratings)


def release_year_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return release_year_ratings(t.movie_ratings, t.movies)


def age_band_genre_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return age_band_genre_ratings(t.movie_ratings, t.viewers, t.movies)


def ratings_k_core_job(spark: SparkSession, root: str) -> DataFrame:
    return ratings_k_core(Tables(spark, root).movie_ratings)
