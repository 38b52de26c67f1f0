import math

import pytest

from tessera.plans import sketches as K
from tessera.sources.tables import Tables

from .conftest import data_path
from .support import duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_raters_within_bound(spark, folder):
    root = data_path(folder)
    got = {r.movie_id: r.est_users for r in K.approx_distinct_raters_per_movie_job(spark, root).collect()}
    exact = dict(duck(root).execute(
        "SELECT movie_id, count(DISTINCT user_id) FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.1 * v for k, v in exact.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_bound(spark, folder):
    root = data_path(folder)
    df = K.approx_distinct_customers_by_month_job(spark, root)
    assert df.schema.simpleString() == "struct<year:int,month:int,est_customers:bigint>"
    got = {(r.year, r.month): r.est_customers for r in df.collect()}
    exact = {(y, m): n for y, m, n in duck(root).execute("""
        SELECT year(t), month(t), count(DISTINCT customer_trx_id) FROM (
          SELECT customer_trx_id, CASE WHEN regexp_full_match(order_purchase_timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                 THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M') END AS t FROM shop_orders)
        WHERE t IS NOT NULL GROUP BY 1, 2""").fetchall()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def _rank_ok(values_sorted, value, p, tol):
    n = len(values_sorted)
    lo = sum(1 for v in values_sorted if v < value) + 1
    hi = sum(1 for v in values_sorted if v <= value)
    target = p * n
    return lo - tol * n - 1 <= target <= hi + tol * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_rating_quantiles_ranks(spark, folder):
    root = data_path(folder)
    df = K.approx_rating_quantiles_per_genre_job(spark, root)
    assert df.schema.simpleString() == "struct<genre:string,p50:double,p90:double>"
    rows = duck(root).execute("""
        WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) rn
                   FROM movies) WHERE rn = 1)
        SELECT g, list(rating ORDER BY rating) FROM (
          SELECT unnest(list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)),
                                    lambda x: x <> '')) AS g, r.rating
          FROM movie_ratings r JOIN l USING (movie_id) WHERE r.rating IS NOT NULL) GROUP BY g""").fetchall()
    exact = dict(rows)
    got = {r.genre: (r.p50, r.p90) for r in df.collect()}
    assert got.keys() == exact.keys()
    for g, (p50, p90) in got.items():
        assert _rank_ok(exact[g], p50, 0.5, 0.01) and _rank_ok(exact[g], p90, 0.9, 0.01)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_value_quantile_ranks(spark, folder):
    root = data_path(folder)
    df = K.approx_order_value_quantiles_job(spark, root)
    assert df.schema.simpleString() == (
        "struct<customer_country:string,p25:double,p50:double,p75:double,p99:double>")
    rows = duck(root).execute("""
        WITH v AS (SELECT order_id, sum(price + coalesce(freight_value, 0)) AS value
                   FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
        c AS (SELECT DISTINCT o.order_id, c.customer_country FROM shop_orders o
              JOIN shop_customers c USING (customer_trx_id))
        SELECT customer_country, list(CAST(value AS DOUBLE) ORDER BY value) FROM v JOIN c USING (order_id)
        GROUP BY customer_country""").fetchall()
    exact = {k: v for k, v in rows}
    got = {r.customer_country: r for r in df.collect()}
    assert got.keys() == exact.keys()
    for k, r in got.items():
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            assert _rank_ok(exact[k], r[name], p, 0.01), (k, name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_words_bounds(spark, folder):
    root = data_path(folder)
    df = K.approx_frequent_words_job(spark, root)
    assert df.schema.simpleString() == "struct<word:string,est_count:bigint>"
    counts = dict(duck(root).execute("""
        SELECT w, count(*) FROM (SELECT unnest(list_filter(string_split_regex(
            regexp_replace(lower(review), '[.,@!^]', '', 'g'), '[ ",()*]'), lambda t: t <> '')) AS w
        FROM hotel_reviews) GROUP BY w""").fetchall())
    n = sum(counts.values())
    got = {r.word: r.est_count for r in df.collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * n} <= got.keys()
    assert all(counts[w] >= 0.0005 * n and abs(c - counts[w]) <= 0.0005 * n for w, c in got.items())
    assert not math.isnan(n)


def test_quantiles_by_hand(spark):
    # Made-up ratings: one genre with values 1..10.
    ratings = spark.createDataFrame([(1, 1, float(v), 0, "a") for v in range(1, 11)],
                                    "user_id long, movie_id long, rating double, ts long, shard string")
    movies = spark.createDataFrame([(1, "M (2000)", "G", 1)], "movie_id long, title string, genres string, line_no long")
    r = K.approx_rating_quantiles_per_genre(ratings, movies).first()
    assert (r.p50, r.p90) == (5.0, 9.0)
    assert Tables  # imported for symmetry with other tests


@pytest.mark.parametrize("folder", FOLDERS)
def test_rating_quantiles_equal_exact_sql(spark, folder):
    from tessera.plans import ratings_sql as RQ

    from .support import assert_same
    root = data_path(folder)
    assert_same(K.approx_rating_quantiles_per_genre_job(spark, root), duck(root), RQ.RATING_QUANTILES_PER_GENRE)


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_words_equal_exact_sql(spark, folder):
    from tessera.plans import reviews_sql as VQ

    from .support import assert_same
    root = data_path(folder)
    assert_same(K.approx_frequent_words_job(spark, root), duck(root), VQ.FREQUENT_WORDS_BY_SHARE)
