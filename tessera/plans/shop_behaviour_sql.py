"""DuckDB SQL that states the results of ``tessera.plans.shop_behaviour`` and ``sales_facts``."""

NUMERIC_SCORE = r"""
CASE WHEN regexp_full_match(trim(review_score), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
     THEN CAST(trim(review_score) AS DOUBLE) END
"""

PURCHASE_TIME = r"""
CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
     THEN try_cast(order_purchase_timestamp || ':00' AS TIMESTAMP) END
"""

CATEGORIES_BOUGHT_TOGETHER = """
WITH basket AS (
  SELECT DISTINCT order_id, product_category_name AS category
  FROM order_items JOIN products USING (product_id) WHERE product_category_name IS NOT NULL),
total AS (SELECT count(DISTINCT order_id) AS n FROM basket),
single AS (SELECT category, count(*) AS n FROM basket GROUP BY category),
pair AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_orders
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.category < b.category GROUP BY ALL)
SELECT category_a, category_b, n_orders, n_orders / total.n AS support,
       (n_orders / total.n) / ((sa.n / total.n) * (sb.n / total.n)) AS lift
FROM pair, total JOIN single sa ON sa.category = category_a JOIN single sb ON sb.category = category_b
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH bought AS (
  SELECT DISTINCT customer_trx_id AS c, date_trunc('month', {PURCHASE_TIME}) AS m
  FROM shop_orders WHERE {PURCHASE_TIME} IS NOT NULL),
cohort AS (SELECT c, min(m) AS first FROM bought GROUP BY c),
size AS (SELECT first, count(*) AS n FROM cohort GROUP BY first)
SELECT CAST(year(first) AS INT) AS cohort_year, CAST(month(first) AS INT) AS cohort_month,
       CAST(date_diff('month', first, m) AS INT) AS months_later, count(*) AS n_customers,
       count(*) / any_value(size.n) AS share
FROM bought JOIN cohort USING (c) JOIN size USING (first) GROUP BY first, m
"""

LATE_DELIVERY_REVIEW_SCORES = f"""
WITH delay AS (
  SELECT order_id, max(date_diff('day', CAST(shipping_limit_date AS DATE), CAST(order_delivered_carrier_date AS DATE))) AS d
  FROM order_items JOIN shop_orders USING (order_id) WHERE order_delivered_carrier_date IS NOT NULL GROUP BY order_id),
score AS (SELECT order_id, {NUMERIC_SCORE} AS s FROM order_reviews)
SELECT CAST(d AS INT) AS delay_days, count(DISTINCT order_id) AS n_orders, avg(s) AS avg_review_score
FROM delay JOIN score USING (order_id) WHERE s IS NOT NULL GROUP BY d
"""

SALES_LINE_FACTS = f"""
WITH line AS (
  SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id
    ORDER BY product_id NULLS LAST, seller_id NULLS LAST, price NULLS LAST, freight_value NULLS LAST,
             shipping_limit_date NULLS LAST) = 1),
orders AS (
  SELECT *, {PURCHASE_TIME} AS purchase_ts FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY customer_trx_id NULLS LAST, order_status NULLS LAST, order_purchase_timestamp NULLS LAST,
             order_delivered_carrier_date NULLS LAST) = 1),
customer AS (
  SELECT * FROM shop_customers QUALIFY row_number() OVER (PARTITION BY customer_trx_id
    ORDER BY customer_country NULLS LAST, customer_city NULLS LAST) = 1),
score AS (
  SELECT order_id, avg({NUMERIC_SCORE}) AS avg_review_score FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id)
SELECT order_id, order_item_id, product_id, product_category_name, seller_id, customer_trx_id, customer_country,
       order_status, purchase_ts, price, freight_value, price + freight_value AS line_total, avg_review_score
FROM line JOIN orders USING (order_id) LEFT JOIN customer USING (customer_trx_id)
LEFT JOIN products USING (product_id) LEFT JOIN score USING (order_id)
"""
