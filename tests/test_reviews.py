import os

import pytest

from tessera.plans import reviews as V
from tessera.plans import reviews_sql as SQL
from tessera.sources.tables import Tables

from .conftest import data_path
from .support import assert_same, duck

TOKEN_SCHEMA = "id:bigint,word:string,category:string,aspect:string,sentiment:string"
TOP_SCHEMA = "category:string,rank:int,word:string,freq:bigint"

CASES = {
    "reviews_lowercased": (V.reviews_lowercased_job, SQL.REVIEWS_LOWERCASED,
                           "id:bigint,review:string,category:string,aspect:string,sentiment:string"),
    "review_tokens": (V.review_tokens_job, SQL.REVIEW_TOKENS, TOKEN_SCHEMA),
    "review_space_tokens": (V.review_space_tokens_job, SQL.REVIEW_SPACE_TOKENS, TOKEN_SCHEMA),
    "sentiment_word_lift": (V.sentiment_word_lift_job, SQL.SENTIMENT_WORD_LIFT,
                            "word:string,n_positive:bigint,n_negative:bigint,share_positive:double,lift:double"),
    "review_tokens_no_stopwords": (V.review_tokens_no_stopwords_job, SQL.REVIEW_TOKENS_NO_STOPWORDS, TOKEN_SCHEMA),
    "frequent_words": (V.frequent_words_job, SQL.FREQUENT_WORDS, "word:string,total_count:bigint"),
    "reviews_by_category": (V.reviews_by_category_job, SQL.REVIEWS_BY_CATEGORY,
                            "category:string,total_comments:bigint"),
    "reviews_by_aspect": (V.reviews_by_aspect_job, SQL.REVIEWS_BY_ASPECT, "aspect:string,total_comments:bigint"),
    "top_negative_aspect": (V.top_negative_aspect_job, SQL.TOP_NEGATIVE_ASPECT, "aspect:string,total:bigint"),
    "top_positive_aspect": (V.top_positive_aspect_job, SQL.TOP_POSITIVE_ASPECT, "aspect:string,total:bigint"),
    "top_positive_words": (V.top_positive_words_job, SQL.TOP_POSITIVE_WORDS, TOP_SCHEMA),
    "top_negative_words": (V.top_negative_words_job, SQL.TOP_NEGATIVE_WORDS, TOP_SCHEMA),
    "top_category_words": (V.top_category_words_job, SQL.TOP_CATEGORY_WORDS, TOP_SCHEMA),
    "top_words_per_aspect": (V.top_words_per_aspect_job, SQL.TOP_WORDS_PER_ASPECT,
                             "aspect:string,rank:int,word:string,freq:bigint"),
    "category_word_counts": (V.category_word_counts_job, SQL.CATEGORY_WORD_COUNTS,
                             "category:string,word:string,freq:bigint"),
    "word_counts_by_sentiment": (V.word_counts_by_sentiment_job, SQL.WORD_COUNTS_BY_SENTIMENT,
                                 "sentiment:string,word:string,freq:bigint"),
    "category_words_nested": (V.category_words_nested_job, SQL.CATEGORY_WORDS_NESTED, "category:string,line:string"),
    "review_count_reports": (V.review_count_reports_job, SQL.REVIEW_COUNT_REPORTS, "report:string,line:string"),
    "category_aspect_sentiment_counts": (V.category_aspect_sentiment_counts_job, SQL.CATEGORY_ASPECT_SENTIMENT_COUNTS,
                                         "category:string,aspect:string,n_positive:bigint,n_negative:bigint,"
                                         "n_other:bigint"),
    "aspect_sentiment_share": (V.aspect_sentiment_share_job, SQL.ASPECT_SENTIMENT_SHARE,
                               "aspect:string,n_rows:bigint,positive_share:double,negative_share:double"),
    "distinct_reviews_per_category": (V.distinct_reviews_per_category_job, SQL.DISTINCT_REVIEWS_PER_CATEGORY,
                                      "category:string,n_rows:bigint,n_ids:bigint,n_null_ids:bigint"),
    "review_label_conflicts": (V.review_label_conflicts_job, SQL.REVIEW_LABEL_CONFLICTS,
                               "id:bigint,category:string,aspect:string,sentiments:array<string>"),
    "review_length_stats": (V.review_length_stats_job, SQL.REVIEW_LENGTH_STATS,
                            "category:string,n_reviews:bigint,avg_tokens:double,max_tokens:bigint"),
    "stopword_share_by_category": (V.stopword_share_by_category_job, SQL.STOPWORD_SHARE_BY_CATEGORY,
                                   "category:string,n_tokens:bigint,n_stop:bigint,stop_share:double"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, folder):
    job, sql, schema = CASES[name]
    root = data_path(folder)
    df = job(spark, root)
    assert df.schema.simpleString() == f"struct<{schema}>"
    assert_same(df, duck(root), sql)


def test_tokenizers_on_hand_written_rows(spark):
    # Made-up review text with punctuation glued to words.
    reviews = spark.createDataFrame(
        [(1, "The bed, the (view). Good,cheap", "C", "A", "positive"),
         (None, "the bed", "C", "A", "positive"),
         (2, None, "C", "A", "negative"),
         (3, "", "D", "A", "negative")],
        "id long, review string, category string, aspect string, sentiment string",
    )
    stop = spark.createDataFrame([("the",), ("the",), ("of the",), ("Bed",)], "word string")
    no_stop = [r.word for r in V.review_tokens_no_stopwords(reviews, stop).where("id = 1").collect()]
    assert sorted(no_stop) == ["bed", "goodcheap", "view"]  # rows have no order
    top = {(r.word, r.freq) for r in V.top_category_words(reviews, stop).collect()}
    assert top == {("bed,", 1), ("(view).", 1), ("good,cheap", 1), ("bed", 1)}
    by_cat = {r.category: r.total_comments for r in V.reviews_by_category(reviews).collect()}
    assert by_cat == {"C": 2, "D": 1}
    assert V.top_positive_aspect(reviews).collect()[0].total == 1


def test_ties_keep_first_words_in_order(spark):
    # Made-up text: six words, each once.
    reviews = spark.createDataFrame([(1, "f e d c b a", "C", "A", "positive")],
                                    "id long, review string, category string, aspect string, sentiment string")
    stop = spark.createDataFrame([("zzz",)], "word string")
    words = [r.word for r in V.top_positive_words(reviews, stop).orderBy("rank").collect()]
    assert words == ["a", "b", "c", "d", "e"]


def test_totals_by_category_and_aspect_agree(spark):
    reviews = Tables(spark, data_path("sf0.01")).hotel_reviews
    a = V.reviews_by_category(reviews).agg({"total_comments": "sum"}).first()[0]
    b = V.reviews_by_aspect(reviews).agg({"total_comments": "sum"}).first()[0]
    assert a == b


def test_token_export_round_trip(spark, scratch):
    reviews = Tables(spark, data_path("odd")).hotel_reviews
    back = V.review_tokens_export(reviews, os.path.join(scratch, "tokens"))
    assert back.exceptAll(V.review_tokens(reviews)).count() == 0
    assert V.review_tokens(reviews).exceptAll(back).count() == 0


def test_stop_list_is_broadcast(spark):
    t = Tables(spark, data_path("sf0.01"))
    plan = V.top_category_words(t.hotel_reviews, t.stop_words)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan
