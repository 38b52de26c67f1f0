import os

import pytest

from tessera.plans import ratings as R
from tessera.plans import reports as P
from tessera.plans import reports_sql as SQL
from tessera.plans import reviews as V
from tessera.sources.tables import Tables

from .conftest import data_path
from .support import assert_same, duck

CASES = {
    "movie_rating_report": (P.movie_rating_report_job, SQL.MOVIE_RATING_REPORT, "movie_id:bigint,line:string"),
    "genre_rating_report": (P.genre_rating_report_job, SQL.GENRE_RATING_REPORT, "genre:string,line:string"),
    "movie_gender_report": (P.movie_gender_report_job, SQL.MOVIE_GENDER_REPORT, "movie_id:bigint,line:string"),
    "movie_age_report": (P.movie_age_report_job, SQL.MOVIE_AGE_REPORT, "movie_id:bigint,line:string"),
    "top_rated_movie_sentence": (P.top_rated_movie_sentence_job, SQL.TOP_RATED_MOVIE_SENTENCE,
                                 "movie_id:bigint,line:string"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, folder):
    job, sql, schema = CASES[name]
    root = data_path(folder)
    df = job(spark, root)
    assert df.schema.simpleString() == f"struct<{schema}>"
    assert_same(df, duck(root), sql)


def test_half_up_on_exact_mean(spark):
    # Made-up ratings whose mean 2.25 must print as 2.3.
    ratings = spark.createDataFrame([(1, 7, 2.0, 0, "a"), (2, 7, 2.5, 0, "a")],
                                    "user_id long, movie_id long, rating double, ts long, shard string")
    movies = spark.createDataFrame([(7, "Seven (1995)", "Drama", 1)],
                                   "movie_id long, title string, genres string, line_no long")
    line = P.movie_rating_report(ratings, movies).first().line
    assert line == "Seven (1995)\t    Average rating: 2.3 (Total ratings: 2)"


def test_report_writers(spark, scratch):
    t = Tables(spark, data_path("sf0.01"))
    report = P.movie_rating_report(t.movie_ratings, t.movies)
    out = os.path.join(scratch, "ratings")
    P.write_movie_rating_report(report, out)
    assert spark.read.text(out).count() == report.count()
    with pytest.raises(Exception):
        P.write_movie_rating_report(report, out)
    ages = os.path.join(scratch, "ages")
    age_report = P.movie_age_report(t.movie_ratings, t.viewers, t.movies)
    P.write_movie_age_report(age_report, ages)
    P.write_movie_age_report(age_report, ages)
    assert spark.read.text(ages).count() == age_report.count()
    assert spark.read.text(ages).where("value LIKE '%nu%' AND value NOT LIKE '%NA%'").count() <= age_report.count()


def test_genre_and_gender_reports_read_back(spark, scratch):
    ratings = spark.createDataFrame([(1, 7, 4.0), (2, 7, 4.5), (3, 8, 1.0)], "user_id long, movie_id long, rating double")
    movies = spark.createDataFrame([(7, " Up, Again (2001) ", "Drama|War", 1), (8, "Low (1999)", "War", 2)], "movie_id long, title string, genres string, line_no long")
    viewers = spark.createDataFrame([(1, "M", 20, 1, "0"), (2, "f", 30, 1, "0"), (3, "M", 40, 1, "0")],
                                    "user_id long, gender string, age int, occupation_id long, zip string")
    genres, genders = os.path.join(scratch, "genres"), os.path.join(scratch, "genders")
    P.write_genre_rating_report(P.genre_rating_report(ratings, movies), genres)
    P.write_movie_gender_report(P.movie_gender_report(ratings, viewers, movies), genders)
    lines = lambda path: sorted(r.value for r in spark.read.text(path).collect())
    assert lines(genres) == ["Drama\tAvg: 4.25, Count: 2", "War\tAvg: 3.17, Count: 3"]
    assert lines(genders) == ["Low (1999)\tMale: 1.00, Female: 0.00", "Up, Again (2001)\tMale: 4.00, Female: 4.50"]
    with pytest.raises(Exception, match="already exists"):
        P.write_genre_rating_report(P.genre_rating_report(ratings, movies), genres)


def test_count_reports_written_descending(spark, scratch):
    t = Tables(spark, data_path("sf0.01"))
    root = os.path.join(scratch, "counts")
    P.write_review_count_reports(V.review_count_reports(t.hotel_reviews), root)
    lines = [r.value for r in spark.read.text(os.path.join(root, "category")).collect()]
    counts = [int(x.rsplit(":", 1)[1]) for x in lines]
    assert counts == sorted(counts, reverse=True)
    assert len(lines) == V.reviews_by_category(t.hotel_reviews).count()


def test_catalog_and_k_core_writers(spark, scratch):
    t = Tables(spark, data_path("odd"))
    cat = os.path.join(scratch, "catalog")
    R.write_movie_catalog(t.movies, cat)
    R.write_movie_catalog(t.movies, cat)
    assert spark.read.parquet(cat).count() == R.movie_catalog_latest(t.movies).count()
    core = os.path.join(scratch, "core")
    R.write_ratings_k_core(t.movie_ratings, core, 2, 2)
    assert spark.read.parquet(core).count() == R.ratings_k_core(t.movie_ratings, 2, 2).count()
