"""DuckDB SQL for the final state of each streaming job, used to test it.

A running aggregate that has seen every row must equal the batch analysis, so most
statements reuse the batch SQL."""

from tessera.plans import rating_lines_sql as LQ
from tessera.plans import ratings_sql as RQ
from tessera.plans import reviews_sql as VQ
from tessera.plans import shop_sql as SQ

MOVIE_RATING_STATS = """
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

YEARLY_RATINGS = RQ.YEARLY_RATINGS

DISTINCT_RATINGS = "SELECT DISTINCT user_id, movie_id, rating, ts, shard FROM movie_ratings"

REVIEW_WORD_COUNTS = f"""
WITH {VQ._TOKENS}
SELECT word, count(*) AS total_count FROM tokens WHERE id IS NOT NULL GROUP BY word
"""

ORDERS_BY_MONTH = SQ.ORDERS_BY_MONTH

SELLER_REVENUE = SQ.SELLER_REVENUE

CATEGORY_SENTIMENT_COUNTS = """
SELECT category, sentiment, count(*) AS n_rows FROM hotel_reviews GROUP BY category, sentiment
"""

MOVIE_CATALOG = RQ.MOVIE_CATALOG_LATEST

RATING_LINES_INGEST = LQ.RATING_LINES_PARSE

LATE_LINE_ALERTS = """
SELECT DISTINCT order_id, order_item_id, seller_id,
       CAST(date_diff('day', CAST(shipping_limit_date AS DATE), CAST(order_delivered_carrier_date AS DATE)) AS INT) AS delay_days
FROM order_items JOIN shop_orders USING (order_id)
WHERE CAST(order_delivered_carrier_date AS DATE) > CAST(shipping_limit_date AS DATE)
"""
