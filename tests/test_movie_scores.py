import numpy as np
import pytest

from tessera.plans.movie_scores import rater_adjusted_movie_scores
from tessera.sources.tables import Tables

from .conftest import data_path


def solved(rows, penalty):
    """The same offsets from the normal equations of all users and movies."""
    users, movies = ({k: i for i, k in enumerate(sorted({r[c] for r in rows}))} for c in (0, 1))
    size = len(users) + len(movies)
    left, right = np.eye(size) * penalty, np.zeros(size)
    mean = np.mean([r[2] for r in rows])
    for user, movie, rating in rows:
        at = [users[user], len(users) + movies[movie]]
        left[np.ix_(at, at)] += 1
        right[at] += rating - mean
    offsets = np.linalg.solve(left, right)
    return {m: mean + offsets[len(users) + i] for m, i in movies.items()}


def test_scores_match_the_normal_equations(spark):
    ratings = Tables(spark, data_path("sf0.001")).movie_ratings
    rows = [tuple(r) for r in ratings.where("rating is not null").select("user_id", "movie_id", "rating").collect()]
    want = solved(rows, 5.0)
    got = {r.movie_id: r for r in rater_adjusted_movie_scores(ratings).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[m].adjusted_score / want[m] - 1) for m in want) < 1e-3
    assert sum(r.n_ratings for r in got.values()) == len(rows)


def test_one_rating_and_none(spark):
    row, = rater_adjusted_movie_scores(spark.createDataFrame([(1, 2, 4.0)], "user_id long, movie_id long, rating double")).collect()
    assert tuple(row) == (2, 1, 4.0, pytest.approx(4.0))
    empty = spark.createDataFrame([(1, 2, None)], "user_id long, movie_id long, rating double")
    assert rater_adjusted_movie_scores(empty).count() == 0
