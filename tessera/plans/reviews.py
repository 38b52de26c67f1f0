"""Hotel-review text analyses.

Input ``hotel_reviews`` has one row per (review, category, aspect) label: id, review,
category, aspect, sentiment.  A review with several labels appears on several rows,
and every analysis counts rows, not distinct reviews, unless it says otherwise.

Two word pipelines exist (see ``tessera.functions.text``): the token table and word
counts use ``tokenize_default``; the top-word reports use ``tokenize_spaces`` and keep
punctuation on words.  Stop words match byte for byte, so entries with capitals or
spaces never match a token.

Scale notes: rows are filtered by sentiment before exploding text; the planner decides
from its size whether the stop list is broadcast; word counts aggregate partially
per task, so a very frequent word costs one row per task in the shuffle; top-k per
group is planned as a ``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import lowercase, tokenize_default, tokenize_spaces
from tessera.operators.joins import flag_listed, remove_listed
from tessera.operators.ranking import arg_max, top_k_per_group
from tessera.session import scratch_path
from tessera.sources.sinks import read_delimited, write_delimited, write_key_value
from tessera.sources.tables import Tables

POSITIVE = "positive"
NEGATIVE = "negative"
LABEL_COLUMNS = ("id", "category", "aspect", "sentiment")
TOKEN_SCHEMA = "id bigint, word string, category string, aspect string, sentiment string"


# ---------------------------------------------------------------------------
# row-level tables


def reviews_lowercased(reviews: DataFrame) -> DataFrame:
    """The review table with the text lower-cased (Unicode) and other columns unchanged."""
    return reviews.select("id", lowercase("review").alias("review"), "category", "aspect", "sentiment")


def review_tokens(reviews: DataFrame) -> DataFrame:
    """One row per token occurrence per review row (default tokenizer)."""
    return reviews.select(
        "id", F.explode(tokenize_default("review")).alias("word"), "category", "aspect", "sentiment"
    )


def review_space_tokens(reviews: DataFrame) -> DataFrame:
    """One row per token of the space-only tokenizer (lower case, punctuation kept),
    stop words included: the tokens the top-word lists count before removing stop
    words, for comparison with ``review_tokens``."""
    return reviews.select(
        "id", F.explode(tokenize_spaces("review")).alias("word"), "category", "aspect", "sentiment"
    )


def review_tokens_no_stopwords(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The token rows without tokens equal to a stop word."""
    return remove_listed(review_tokens(reviews), stop_words, "word")


def review_tokens_export(reviews: DataFrame, path: str) -> DataFrame:
    """Write the token table as tab-separated text to ``path`` and read it back."""
    tokens = review_tokens(reviews)
    write_delimited(tokens, path, sep="\t", mode="errorifexists")
    return read_delimited(reviews.sparkSession, path, TOKEN_SCHEMA, sep="\t")


# ---------------------------------------------------------------------------
# counts


def frequent_words(reviews: DataFrame, above: int = 500) -> DataFrame:
    """Words (default tokenizer, stop words included) occurring more than ``above`` times
    over rows with a non-null id."""
    tokens = review_tokens(reviews.where(F.col("id").isNotNull()))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("total_count"))
    return counts.where(F.col("total_count") > above)


def _rows_per(reviews: DataFrame, key: str) -> DataFrame:
    return reviews.groupBy(key).agg(F.count("id").alias("total_comments"))


def reviews_by_category(reviews: DataFrame) -> DataFrame:
    """Rows with a non-null id per category (a category whose ids are all null shows 0)."""
    return _rows_per(reviews, "category")


def reviews_by_aspect(reviews: DataFrame) -> DataFrame:
    """Rows with a non-null id per aspect."""
    return _rows_per(reviews, "aspect")


def top_sentiment_aspect(reviews: DataFrame, sentiment: str) -> DataFrame:
    """The aspect with the most rows of exactly this sentiment (non-null ids), ties to the
    smallest aspect; no such rows gives no row."""
    counts = (
        reviews.where(F.col("sentiment") == sentiment)
        .groupBy("aspect")
        .agg(F.count("id").alias("total"))
    )
    return arg_max(counts, [F.col("total").desc(), F.col("aspect").asc()])


def top_negative_aspect(reviews: DataFrame) -> DataFrame:
    return top_sentiment_aspect(reviews, NEGATIVE)


def top_positive_aspect(reviews: DataFrame) -> DataFrame:
    return top_sentiment_aspect(reviews, POSITIVE)


def category_aspect_sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Rows per (category, aspect) split into exact 'positive', exact 'negative' and the
    rest (nulls and variants)."""
    s = F.col("sentiment")
    counts = reviews.groupBy("category", "aspect").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(s == POSITIVE).alias("n_positive"),
        F.count_if(s == NEGATIVE).alias("n_negative"),
    )
    return counts.select(
        "category", "aspect", "n_positive", "n_negative",
        (F.col("n") - F.col("n_positive") - F.col("n_negative")).alias("n_other"),
    )


def aspect_sentiment_share(reviews: DataFrame) -> DataFrame:
    """Per aspect: rows, and the shares of exact 'positive' and 'negative' rows."""
    s = F.col("sentiment")
    counts = reviews.groupBy("aspect").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(s == POSITIVE).alias("_pos"),
        F.count_if(s == NEGATIVE).alias("_neg"),
    )
    return counts.select(
        "aspect", "n_rows",
        (F.col("_pos") / F.col("n_rows")).alias("positive_share"),
        (F.col("_neg") / F.col("n_rows")).alias("negative_share"),
    )


def distinct_reviews_per_category(reviews: DataFrame) -> DataFrame:
    """Per category: all rows, distinct non-null ids, rows with a null id."""
    return reviews.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_ids"),
        F.count_if(F.col("id").isNull()).alias("n_null_ids"),
    )


def review_label_conflicts(reviews: DataFrame) -> DataFrame:
    """(id, category, aspect) labelled with two or more different sentiment texts."""
    labelled = reviews.where(F.col("id").isNotNull() & F.col("sentiment").isNotNull())
    sets = labelled.groupBy("id", "category", "aspect").agg(
        F.array_sort(F.collect_set("sentiment")).alias("sentiments")
    )
    return sets.where(F.size("sentiments") >= 2)


def review_length_stats(reviews: DataFrame) -> DataFrame:
    """Per category: distinct (id, review) pairs with non-null id, their mean and largest
    token count (default tokenizer; null text has 0 tokens)."""
    # Tokens are counted before deduplication, so the shuffle carries a 32-byte digest
    # of each text instead of the text itself.
    per_row = reviews.where(F.col("id").isNotNull()).select(
        "category", "id", F.sha2("review", 256).alias("digest"),
        F.coalesce(F.size(tokenize_default("review")), F.lit(0)).alias("n"),
    )
    lengths = per_row.distinct()
    return lengths.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("n").alias("avg_tokens"),
        F.max("n").cast("bigint").alias("max_tokens"),
    )


def stopword_share_by_category(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per category: tokens (default tokenizer), how many are stop words, and the share."""
    per_word = review_tokens(reviews).groupBy("category", "word").agg(F.count(F.lit(1)).alias("n"))
    flagged = flag_listed(per_word, stop_words, "word", "is_stop")
    totals = flagged.groupBy("category").agg(
        F.sum("n").alias("n_tokens"),
        F.coalesce(F.sum(F.when(F.col("is_stop"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_stop"),
    )
    return totals.select("category", "n_tokens", "n_stop", (F.col("n_stop") / F.col("n_tokens")).alias("stop_share"))


# ---------------------------------------------------------------------------
# top words (space tokenizer, stop words removed)


def _space_words(reviews: DataFrame, stop_words: DataFrame, key: str) -> DataFrame:
    words = reviews.select(key, F.explode(tokenize_spaces("review")).alias("word"))
    return remove_listed(words, stop_words, "word")


def word_frequencies(
    reviews: DataFrame, stop_words: DataFrame, key: str = "category", sentiment: str | None = None
) -> DataFrame:
    """key, word, freq: occurrences of each non-stop word (space tokenizer) per key,
    over rows of exactly ``sentiment`` when given."""
    rows = reviews if sentiment is None else reviews.where(F.col("sentiment") == sentiment)
    return _space_words(rows, stop_words, key).groupBy(key, "word").agg(F.count(F.lit(1)).alias("freq"))


def top_words(
    reviews: DataFrame,
    stop_words: DataFrame,
    k: int = 5,
    key: str = "category",
    sentiment: str | None = None,
) -> DataFrame:
    """Per key, the k most frequent non-stop words; ties by word ascending; rank 1..k."""
    freq = word_frequencies(reviews, stop_words, key, sentiment)
    top = top_k_per_group(freq, key, [F.col("freq").desc(), F.col("word").asc()], k)
    return top.select(key, F.col("rank").cast("int"), "word", "freq")


def top_positive_words(reviews: DataFrame, stop_words: DataFrame, k: int = 5) -> DataFrame:
    return top_words(reviews, stop_words, k, "category", POSITIVE)


def top_negative_words(reviews: DataFrame, stop_words: DataFrame, k: int = 5) -> DataFrame:
    return top_words(reviews, stop_words, k, "category", NEGATIVE)


def top_category_words(reviews: DataFrame, stop_words: DataFrame, k: int = 5) -> DataFrame:
    return top_words(reviews, stop_words, k, "category", None)


def top_words_per_aspect(reviews: DataFrame, stop_words: DataFrame, k: int = 5) -> DataFrame:
    return top_words(reviews, stop_words, k, "aspect", None)


def category_word_counts(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Full (category, word, freq) table, stop words removed."""
    return word_frequencies(reviews, stop_words, "category")


def word_counts_by_sentiment(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(sentiment, word, freq) over rows of exactly 'positive' or 'negative'."""
    rows = reviews.where(F.col("sentiment").isin(POSITIVE, NEGATIVE))
    return word_frequencies(rows, stop_words, "sentiment")


def category_words_nested(
    reviews: DataFrame, stop_words: DataFrame, sentiment: str = "all", k: int = 5
) -> DataFrame:
    """One line per category: ``CATEGORY,{(CATEGORY,word,freq),...}`` in rank order.

    ``sentiment`` is 'all', 'positive' or 'negative'.  Each category holds at most k
    entries, so collecting them per category is bounded.
    """
    if sentiment not in ("all", POSITIVE, NEGATIVE):
        raise ValueError(f"sentiment must be 'all', 'positive' or 'negative', not {sentiment!r}")
    top = top_words(reviews, stop_words, k, "category", None if sentiment == "all" else sentiment)
    packed = top.groupBy("category").agg(F.array_sort(F.collect_list(F.struct("rank", "word", "freq"))).alias("t"))
    entries = F.transform(
        "t",
        lambda e: F.concat(
            F.lit("("), F.col("category"), F.lit(","), e["word"], F.lit(","), e["freq"].cast("string"), F.lit(")")
        ),
    )
    line = F.concat(F.col("category"), F.lit(",{"), F.array_join(entries, ","), F.lit("}"))
    return packed.select("category", line.alias("line"))


def review_count_reports(reviews: DataFrame, above: int = 500) -> DataFrame:
    """The three ``key:count`` reports as (report, line): 'count' (frequent words),
    'category' and 'aspect' (rows per key)."""

    def lines(df: DataFrame, report: str, key: str, count: str) -> DataFrame:
        return df.select(
            F.lit(report).alias("report"),
            F.concat(F.col(key), F.lit(":"), F.col(count).cast("string")).alias("line"),
        )

    return (
        lines(frequent_words(reviews, above), "count", "word", "total_count")
        .unionByName(lines(reviews_by_category(reviews), "category", "category", "total_comments"))
        .unionByName(lines(reviews_by_aspect(reviews), "aspect", "aspect", "total_comments"))
    )


def sentiment_word_lift(reviews: DataFrame, stop_words: DataFrame, min_count: int = 20) -> DataFrame:
    """Which words lean positive: per non-stop token (default tokenizer) of rows with
    sentiment exactly 'positive' or 'negative', its occurrences on each side, the
    positive share, and ``lift`` = that share / the positive share of all such tokens.
    Words with fewer than ``min_count`` occurrences are left out."""
    rows = reviews.where(F.col("sentiment").isin(POSITIVE, NEGATIVE))
    tokens = remove_listed(review_tokens(rows), stop_words, "word")
    is_pos = F.col("sentiment") == POSITIVE
    per_word = tokens.groupBy("word").agg(
        F.count_if(is_pos).alias("n_positive"), F.count_if(~is_pos).alias("n_negative")
    )
    overall = tokens.agg(F.avg(is_pos.cast("double"))).scalar()
    total = F.col("n_positive") + F.col("n_negative")
    share = F.col("n_positive") / total
    return per_word.where(total >= min_count).select(
        "word", "n_positive", "n_negative", share.alias("share_positive"), (share / overall).alias("lift")
    )


# ---------------------------------------------------------------------------
# writers


def write_review_tables(reviews: DataFrame, stop_words: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """Write the lower-cased reviews, the token table and the token table without stop
    words as tab-separated text under ``root`` (``lowercased``, ``tokens``,
    ``tokens_no_stopwords``), readable again with ``read_delimited``."""
    base = root.rstrip("/")
    write_delimited(reviews_lowercased(reviews), f"{base}/lowercased", sep="\t", mode=mode)
    write_delimited(review_tokens(reviews), f"{base}/tokens", sep="\t", mode=mode)
    write_delimited(review_tokens_no_stopwords(reviews, stop_words), f"{base}/tokens_no_stopwords", sep="\t", mode=mode)


def write_top_aspects(reviews: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """Write ``aspect,count`` for the most negative and the most positive aspect to
    ``top_negative`` and ``top_positive`` under ``root``."""
    for name, df in (("top_negative", top_negative_aspect(reviews)), ("top_positive", top_positive_aspect(reviews))):
        write_key_value(df, "aspect", "total", f"{root.rstrip('/')}/{name}", sep=",", mode=mode)


# ---------------------------------------------------------------------------
# jobs over a data folder


def reviews_lowercased_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews_lowercased(Tables(spark, root).hotel_reviews)


def review_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return review_tokens(Tables(spark, root).hotel_reviews)


def review_space_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return review_space_tokens(Tables(spark, root).hotel_reviews)


def sentiment_word_lift_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sentiment_word_lift(t.hotel_reviews, t.stop_words)


def review_tokens_no_stopwords_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return review_tokens_no_stopwords(t.hotel_reviews, t.stop_words)


def review_tokens_export_job(spark: SparkSession, root: str) -> DataFrame:
    return review_tokens_export(Tables(spark, root).hotel_reviews, scratch_path(spark, "review-tokens"))


def frequent_words_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_words(Tables(spark, root).hotel_reviews)


def reviews_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews_by_category(Tables(spark, root).hotel_reviews).orderBy(F.desc("total_comments"), "category")


def reviews_by_aspect_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews_by_aspect(Tables(spark, root).hotel_reviews).orderBy(F.desc("total_comments"), "aspect")


def top_negative_aspect_job(spark: SparkSession, root: str) -> DataFrame:
    return top_negative_aspect(Tables(spark, root).hotel_reviews)


def top_positive_aspect_job(spark: SparkSession, root: str) -> DataFrame:
    return top_positive_aspect(Tables(spark, root).hotel_reviews)


def top_positive_words_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_positive_words(t.hotel_reviews, t.stop_words)


def top_negative_words_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_negative_words(t.hotel_reviews, t.stop_words)


def top_category_words_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_category_words(t.hotel_reviews, t.stop_words)


def top_words_per_aspect_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_words_per_aspect(t.hotel_reviews, t.stop_words)


def category_word_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_word_counts(t.hotel_reviews, t.stop_words)


def word_counts_by_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return word_counts_by_sentiment(t.hotel_reviews, t.stop_words)


def category_words_nested_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_words_nested(t.hotel_reviews, t.stop_words)


def review_count_reports_job(spark: SparkSession, root: str) -> DataFrame:
    return review_count_reports(Tables(spark, root).hotel_reviews)


def category_aspect_sentiment_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return category_aspect_sentiment_counts(Tables(spark, root).hotel_reviews)


def aspect_sentiment_share_job(spark: SparkSession, root: str) -> DataFrame:
    return aspect_sentiment_share(Tables(spark, root).hotel_reviews)


def distinct_reviews_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_reviews_per_category(Tables(spark, root).hotel_reviews)


def review_label_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return review_label_conflicts(Tables(spark, root).hotel_reviews)


def review_length_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return review_length_stats(Tables(spark, root).hotel_reviews)


def stopword_share_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stopword_share_by_category(t.hotel_reviews, t.stop_words)
