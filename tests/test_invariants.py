"""Results must not depend on how the input is partitioned, and totals must agree."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.plans import ratings as R
from tessera.plans import reviews as V
from tessera.plans import shop as S
from tessera.sources.tables import Tables

from .conftest import data_path
from .support import _norm

TABLES = ("movie_ratings", "movies", "viewers", "hotel_reviews", "stop_words", "order_items", "shop_orders")

ANALYSES = {
    "movie_rating_summary": lambda t: R.movie_rating_summary(t["movie_ratings"], t["movies"]),
    "genre_rating_weighted": lambda t: R.genre_rating_weighted(t["movie_ratings"], t["movies"]),
    "movie_age_wide": lambda t: R.movie_age_wide(t["movie_ratings"], t["viewers"], t["movies"]),
    "top_rated_movie": lambda t: R.top_rated_movie(t["movie_ratings"], t["movies"], 3),
    "top_positive_words": lambda t: V.top_positive_words(t["hotel_reviews"], t["stop_words"]),
    "review_count_reports": lambda t: V.review_count_reports(t["hotel_reviews"]),
    "seller_ranking": lambda t: S.seller_ranking(t["order_items"]),
    "customer_segments": lambda t: S.customer_segments(t["shop_orders"], t["order_items"]),
}


def bag(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_result_independent_of_partitioning(spark, name):
    base = Tables(spark, data_path("odd"))
    one = {n: base.read(n).coalesce(1) for n in TABLES}
    many = {n: base.read(n).repartition(13, F.rand(3)) for n in TABLES}
    assert bag(ANALYSES[name](one)) == bag(ANALYSES[name](many))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_counts_add_up_to_rated_rows(spark, folder):
    t = Tables(spark, data_path(folder))
    total = R.movie_rating_summary(t.movie_ratings, t.movies).agg(F.sum("n_ratings")).first()[0]
    assert total == t.movie_ratings.where("rating IS NOT NULL").count()
    cats = V.reviews_by_category(t.hotel_reviews).agg(F.sum("total_comments")).first()[0]
    aspects = V.reviews_by_aspect(t.hotel_reviews).agg(F.sum("total_comments")).first()[0]
    assert cats == aspects
