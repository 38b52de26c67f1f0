"""DuckDB SQL stating what each review-text analysis returns."""

# Default tokenizer: lower case, delete . , @ ! ^, split on space, quote, comma, ( ) *.
_TOKENS = """
tokens AS (
    SELECT id, unnest(list_filter(
               string_split_regex(regexp_replace(lower(review), '[.,@!^]', '', 'g'), '[ ",()*]'),
               lambda t: t <> '')) AS word,
           category, aspect, sentiment
    FROM hotel_reviews
)"""

# Space tokenizer with stop words removed, keeping the label columns.
_SPACE_WORDS = """
space_words AS (
    SELECT * FROM (
        SELECT category, aspect, sentiment, id,
               unnest(list_filter(string_split(lower(review), ' '), lambda t: t <> '')) AS word
        FROM hotel_reviews)
    WHERE word NOT IN (SELECT word FROM stop_words)
)"""

REVIEWS_LOWERCASED = "SELECT id, lower(review) AS review, category, aspect, sentiment FROM hotel_reviews"

REVIEW_TOKENS = f"WITH {_TOKENS} SELECT id, word, category, aspect, sentiment FROM tokens"

REVIEW_TOKENS_NO_STOPWORDS = f"""
WITH {_TOKENS}
SELECT id, word, category, aspect, sentiment FROM tokens WHERE word NOT IN (SELECT word FROM stop_words)
"""

FREQUENT_WORDS = f"""
WITH {_TOKENS}
SELECT word, count(*) AS total_count FROM tokens WHERE id IS NOT NULL GROUP BY word HAVING count(*) > 500
"""

REVIEWS_BY_CATEGORY = "SELECT category, count(id) AS total_comments FROM hotel_reviews GROUP BY category"

REVIEWS_BY_ASPECT = "SELECT aspect, count(id) AS total_comments FROM hotel_reviews GROUP BY aspect"

TOP_NEGATIVE_ASPECT = """
SELECT aspect, count(id) AS total FROM hotel_reviews WHERE sentiment = 'negative'
GROUP BY aspect ORDER BY total DESC, aspect ASC LIMIT 1
"""

TOP_POSITIVE_ASPECT = """
SELECT aspect, count(id) AS total FROM hotel_reviews WHERE sentiment = 'positive'
GROUP BY aspect ORDER BY total DESC, aspect ASC LIMIT 1
"""


def _top_words(where: str, key: str = "category", k: int = 5) -> str:
    return f"""
WITH {_SPACE_WORDS},
freq AS (SELECT {key}, word, count(*) AS freq FROM space_words WHERE {where} GROUP BY {key}, word),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY freq DESC, word ASC) AS rank FROM freq)
SELECT {key}, CAST(rank AS INTEGER) AS rank, word, freq FROM ranked WHERE rank <= {k}
"""


TOP_POSITIVE_WORDS = _top_words("sentiment = 'positive'")
TOP_NEGATIVE_WORDS = _top_words("sentiment = 'negative'")
TOP_CATEGORY_WORDS = _top_words("true")
TOP_WORDS_PER_ASPECT = _top_words("true", key="aspect")

CATEGORY_WORD_COUNTS = f"""
WITH {_SPACE_WORDS}
SELECT category, word, count(*) AS freq FROM space_words GROUP BY category, word
"""

WORD_COUNTS_BY_SENTIMENT = f"""
WITH {_SPACE_WORDS}
SELECT sentiment, word, count(*) AS freq FROM space_words
WHERE sentiment IN ('positive', 'negative') GROUP BY sentiment, word
"""

CATEGORY_WORDS_NESTED = f"""
WITH top AS ({_top_words("true")})
SELECT category,
       category || ',{{' || string_agg('(' || category || ',' || word || ',' || CAST(freq AS VARCHAR) || ')', ','
                                      ORDER BY rank) || '}}' AS line
FROM top GROUP BY category
"""

REVIEW_COUNT_REPORTS = f"""
WITH {_TOKENS},
fw AS (SELECT word, count(*) AS c FROM tokens WHERE id IS NOT NULL GROUP BY word HAVING count(*) > 500)
SELECT 'count' AS report, word || ':' || CAST(c AS VARCHAR) AS line FROM fw
UNION ALL
SELECT 'category', category || ':' || CAST(count(id) AS VARCHAR) FROM hotel_reviews GROUP BY category
UNION ALL
SELECT 'aspect', aspect || ':' || CAST(count(id) AS VARCHAR) FROM hotel_reviews GROUP BY aspect
"""

CATEGORY_ASPECT_SENTIMENT_COUNTS = """
SELECT category, aspect,
       count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS n_negative,
       count(*) FILTER (WHERE sentiment IS NULL OR sentiment NOT IN ('positive', 'negative')) AS n_other
FROM hotel_reviews GROUP BY category, aspect
"""

ASPECT_SENTIMENT_SHARE = """
SELECT aspect, count(*) AS n_rows,
       count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_share,
       count(*) FILTER (WHERE sentiment = 'negative') / count(*) AS negative_share
FROM hotel_reviews GROUP BY aspect
"""

DISTINCT_REVIEWS_PER_CATEGORY = """
SELECT category, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(*) FILTER (WHERE id IS NULL) AS n_null_ids
FROM hotel_reviews GROUP BY category
"""

REVIEW_LABEL_CONFLICTS = """
SELECT id, category, aspect, list_sort(list(DISTINCT sentiment)) AS sentiments
FROM hotel_reviews WHERE id IS NOT NULL AND sentiment IS NOT NULL
GROUP BY id, category, aspect HAVING count(DISTINCT sentiment) >= 2
"""

REVIEW_LENGTH_STATS = """
WITH d AS (SELECT DISTINCT category, id, review FROM hotel_reviews WHERE id IS NOT NULL),
n AS (SELECT category,
             coalesce(len(list_filter(string_split_regex(regexp_replace(lower(review), '[.,@!^]', '', 'g'),
                                                         '[ ",()*]'), lambda t: t <> '')), 0) AS n
      FROM d)
SELECT category, count(*) AS n_reviews, avg(n) AS avg_tokens, CAST(max(n) AS BIGINT) AS max_tokens
FROM n GROUP BY category
"""

STOPWORD_SHARE_BY_CATEGORY = f"""
WITH {_TOKENS},
f AS (SELECT category, count(*) AS n_tokens,
             count(*) FILTER (WHERE word IN (SELECT word FROM stop_words)) AS n_stop
      FROM tokens GROUP BY category)
SELECT category, n_tokens, n_stop, n_stop / n_tokens AS stop_share FROM f
"""

REVIEW_SPACE_TOKENS = """
SELECT id, word, category, aspect, sentiment FROM (
    SELECT id, unnest(list_filter(string_split(lower(review), ' '), lambda t: t <> '')) AS word,
           category, aspect, sentiment
    FROM hotel_reviews)
"""

SENTIMENT_WORD_LIFT = f"""
WITH {_TOKENS},
t AS (SELECT word, sentiment = 'positive' AS pos FROM tokens
      WHERE sentiment IN ('positive', 'negative') AND word NOT IN (SELECT word FROM stop_words)),
w AS (SELECT word, count(*) FILTER (WHERE pos) AS n_positive, count(*) FILTER (WHERE NOT pos) AS n_negative
      FROM t GROUP BY word)
SELECT word, n_positive, n_negative, n_positive / (n_positive + n_negative) AS share_positive,
       (n_positive / (n_positive + n_negative)) / (SELECT avg(CAST(pos AS DOUBLE)) FROM t) AS lift
FROM w WHERE n_positive + n_negative >= 20
"""

# Words making up at least 0.1% of all tokens, with their exact counts.
FREQUENT_WORDS_BY_SHARE = f"""
WITH {_TOKENS},
c AS (SELECT word, count(*) AS est_count FROM tokens GROUP BY word)
SELECT word, est_count FROM c
WHERE est_count >= (SELECT CAST(sum(est_count) AS DOUBLE) FROM c) * CAST(0.001 AS DOUBLE)
"""
