import pandas as pd
import pytest

from tessera.plans import ratings as R
from tessera.plans import ratings_sql as SQL
from tessera.sources.tables import Tables

from .conftest import data_path
from .support import assert_same, duck

# (job, DuckDB SQL, expected schema)
CASES = {
    "movie_rating_summary": (R.movie_rating_summary_job, SQL.MOVIE_RATING_SUMMARY,
                             "movie_id:bigint,title:string,avg_rating:double,n_ratings:bigint"),
    "top_rated_movie": (R.top_rated_movie_job, SQL.TOP_RATED_MOVIE,
                        "movie_id:bigint,title:string,n_ratings:bigint,avg_rating:double"),
    "genre_rating_weighted": (R.genre_rating_weighted_job, SQL.GENRE_RATING_WEIGHTED,
                              "genre:string,avg_rating:double,n_ratings:bigint"),
    "genre_rating_mean_of_means": (R.genre_rating_mean_of_means_job, SQL.GENRE_RATING_MEAN_OF_MEANS,
                                   "genre:string,avg_rating:double,n_movies:bigint"),
    "movie_gender_wide": (R.movie_gender_wide_job, SQL.MOVIE_GENDER_WIDE,
                          "movie_id:bigint,title:string,male_avg:double,female_avg:double"),
    "movie_gender_long": (R.movie_gender_long_job, SQL.MOVIE_GENDER_LONG,
                          "movie_id:bigint,gender:string,avg_rating:double"),
    "movie_age_wide": (R.movie_age_wide_job, SQL.MOVIE_AGE_WIDE,
                       "movie_id:bigint,title:string,avg_0_18:double,avg_18_35:double,"
                       "avg_35_50:double,avg_50_plus:double"),
    "movie_age_long": (R.movie_age_long_job, SQL.MOVIE_AGE_LONG,
                       "movie_id:bigint,age_group:string,avg_rating:double"),
    "occupation_ratings": (R.occupation_ratings_job, SQL.OCCUPATION_RATINGS,
                           "occupation:string,n_ratings:bigint,avg_rating:double"),
    "yearly_ratings": (R.yearly_ratings_job, SQL.YEARLY_RATINGS,
                       "year:int,n_ratings:bigint,avg_rating:double"),
    "movie_catalog_latest": (R.movie_catalog_latest_job, SQL.MOVIE_CATALOG_LATEST,
                             "movie_id:bigint,title:string,genres:array<string>,release_year:int"),
    "genre_year_ratings": (R.genre_year_ratings_job, SQL.GENRE_YEAR_RATINGS,
                           "genre:string,year:int,n_ratings:bigint,avg_rating:double"),
    "occupation_gender_ratings": (R.occupation_gender_ratings_job, SQL.OCCUPATION_GENDER_RATINGS,
                                  "occupation:string,gender:string,n_ratings:bigint,avg_rating:double"),
    "user_rating_activity": (R.user_rating_activity_job, SQL.USER_RATING_ACTIVITY,
                             "user_id:bigint,n_ratings:bigint,n_movies:bigint,avg_rating:double,"
                             "first_ts:timestamp,last_ts:timestamp"),
    "movie_rating_histogram": (R.movie_rating_histogram_job, SQL.MOVIE_RATING_HISTOGRAM,
                               "movie_id:bigint,rating:double,n:bigint"),
    "top_movies_per_genre": (R.top_movies_per_genre_job, SQL.TOP_MOVIES_PER_GENRE,
                             "genre:string,rank:int,movie_id:bigint,title:string,avg_rating:double,"
                             "n_ratings:bigint"),
    "rating_duplicates": (R.rating_duplicates_job, SQL.RATING_DUPLICATES,
                          "user_id:bigint,movie_id:bigint,rating:double,ts:bigint,shard:string,copies:bigint"),
    "unknown_movie_ratings": (R.unknown_movie_ratings_job, SQL.UNKNOWN_MOVIE_RATINGS,
                              "movie_id:bigint,n_rows:bigint,n_users:bigint"),
    "unrated_movies": (R.unrated_movies_job, SQL.UNRATED_MOVIES, "movie_id:bigint,title:string"),
    "release_year_ratings": (R.release_year_ratings_job, SQL.RELEASE_YEAR_RATINGS,
                             "decade:int,n_movies:bigint,n_ratings:bigint,avg_rating:double"),
    "age_band_genre_ratings": (R.age_band_genre_ratings_job, SQL.AGE_BAND_GENRE_RATINGS,
                               "age_group:string,genre:string,n_ratings:bigint,avg_rating:double"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, folder):
    job, sql, schema = CASES[name]
    root = data_path(folder)
    df = job(spark, root)
    assert df.schema.simpleString() == f"struct<{schema}>"
    assert_same(df, duck(root), sql)


def _brute_force_k_core(pairs: pd.DataFrame, min_user: int, min_movie: int) -> set:
    current = pairs
    while True:
        du = current.groupby("user_id")["movie_id"].transform("size")
        dm = current.groupby("movie_id")["user_id"].transform("size")
        # Peel one side at a time: a different order from the Spark version, same fixed point.
        kept = current[du >= min_user]
        dm = kept.groupby("movie_id")["user_id"].transform("size")
        kept = kept[dm >= min_movie]
        if len(kept) == len(current):
            return set(map(tuple, kept[["user_id", "movie_id", "n_rows"]].itertuples(index=False)))
        current = kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_k_core_matches_brute_force(spark, folder):
    t = Tables(spark, data_path(folder))
    got = R.ratings_k_core(t.movie_ratings, 5, 5)
    assert got.schema.simpleString() == "struct<user_id:bigint,movie_id:bigint,n_rows:bigint>"
    pdf = t.movie_ratings.toPandas()
    pdf = pdf[pdf["rating"].notna()]
    pairs = pdf.groupby(["user_id", "movie_id"]).size().rename("n_rows").reset_index()
    expected = _brute_force_k_core(pairs, 5, 5)
    assert set(map(tuple, got.toPandas().itertuples(index=False))) == expected
    assert len(expected) > 0


def test_hand_written_edge_cases(spark):
    # Made-up rows: movie 1 is rated 5,5,5 and movie 2 once with 1 in one genre;
    # movie 3 is unlisted, movie 4 is listed twice and never rated.
    ratings = spark.createDataFrame(
        [(1, 1, 5.0, 0, "a"), (1, 1, 5.0, 0, "a"), (2, 1, 5.0, 946684799, "a"), (2, 2, 1.0, 946684800, "b"),
         (3, 3, None, 1, "b"), (3, 3, 2.0, 1, "b"), (3, 3, 2.5, 1, "b")],
        "user_id long, movie_id long, rating double, ts long, shard string",
    )
    movies = spark.createDataFrame(
        [(1, " A (1999) ", "Drama", 1), (2, "B (2000)", " Drama | ", 2), (4, "old", None, 3), (4, "D", "X", 4)],
        "movie_id long, title string, genres string, line_no long",
    )
    weighted = {r.genre: (r.avg_rating, r.n_ratings) for r in R.genre_rating_weighted(ratings, movies).collect()}
    assert weighted["Drama"] == (4.0, 4)
    assert weighted["Unknown"] == (2.25, 2)
    means = {r.genre: r.avg_rating for r in R.genre_rating_mean_of_means(ratings, movies).collect()}
    assert means == {"Drama": 3.0}
    summary = {r.movie_id: (r.title, r.n_ratings) for r in R.movie_rating_summary(ratings, movies).collect()}
    assert summary == {1: ("A (1999)", 3), 2: ("B (2000)", 1), 3: ("Unknown", 2)}
    years = {r.year for r in R.yearly_ratings(ratings).collect()}
    assert years == {1970, 1999, 2000}
    unrated = [(r.movie_id, r.title) for r in R.unrated_movies(movies, ratings).collect()]
    assert unrated == [(4, "D")]
    assert R.top_rated_movie(ratings, movies, min_ratings=3).collect()[0].movie_id == 1
    assert R.top_rated_movie(ratings, movies, min_ratings=4).count() == 0


def test_plans_have_no_python_evaluation(spark):
    root = data_path("sf0.01")
    for name, (job, _, _) in CASES.items():
        plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("k", [5, 40, 120])
def test_k_core_matches_recursive_sql(spark, folder, k):
    from tessera.plans import ratings_sql as RQ
    root = data_path(folder)
    t = Tables(spark, root)
    assert_same(R.ratings_k_core(t.movie_ratings, k, k), duck(root), RQ.k_core_sql(k, k))
