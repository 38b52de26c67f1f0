"""DuckDB SQL stating what each shop analysis returns."""

# Parsed purchase time: exactly 'yyyy-MM-dd HH:mm' and a real calendar time, else null.
_TS = """CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
          THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M') END"""

_USABLE = f"usable AS (SELECT *, {_TS} AS ts FROM shop_orders WHERE {_TS} IS NOT NULL)"

# Numeric score: trimmed text that reads as a decimal number.
_NUM = """CASE WHEN regexp_full_match(trim(review_score), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           THEN CAST(trim(review_score) AS DOUBLE) END"""

# All-digit score as an integer.
_DIGITS = "CASE WHEN regexp_full_match(review_score, '[0-9]+') THEN CAST(review_score AS INTEGER) END"

SHOP_TOTALS = """
SELECT (SELECT count(*) FROM shop_orders) AS total_orders,
       (SELECT count(DISTINCT customer_trx_id) FROM shop_customers) AS unique_customers,
       (SELECT count(DISTINCT seller_id) FROM order_items) AS unique_sellers
"""

ORDERS_BY_COUNTRY = """
SELECT c.customer_country, count(*) AS number_of_orders
FROM shop_orders o JOIN shop_customers c USING (customer_trx_id) GROUP BY c.customer_country
"""

ORDERS_BY_MONTH = f"""
WITH {_USABLE}
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS num_rows
FROM usable GROUP BY 1, 2
"""

ORDERS_BY_STATUS_MONTH = f"""
WITH {_USABLE}
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, order_status,
       count(DISTINCT order_id) AS n_orders
FROM usable GROUP BY 1, 2, 3
"""

REVIEW_SCORE_MEAN = f"SELECT avg({_DIGITS}) AS avg_review_score FROM order_reviews"

REVIEW_SCORE_DISTRIBUTION = f"""
SELECT s AS review_score, count(*) AS n_reviews
FROM (SELECT {_DIGITS} AS s FROM order_reviews) WHERE s IS NOT NULL GROUP BY s
"""

CATEGORY_REVENUE = f"""
WITH {_USABLE}
SELECT p.product_category_name, CAST(sum(i.price + i.freight_value) AS DECIMAL(38,2)) AS total_sales
FROM order_items i JOIN usable o ON i.order_id = o.order_id AND year(o.ts) = 2024
JOIN products p ON i.product_id = p.product_id
GROUP BY p.product_category_name
"""

MONTHLY_CATEGORY_REVENUE = f"""
WITH {_USABLE}
SELECT CAST(year(o.ts) AS INTEGER) AS year, CAST(month(o.ts) AS INTEGER) AS month, p.product_category_name,
       CAST(sum(i.price + i.freight_value) AS DECIMAL(38,2)) AS total_sales
FROM order_items i JOIN usable o USING (order_id) JOIN products p USING (product_id)
GROUP BY 1, 2, 3
"""

BEST_SELLING_CATEGORY = """
SELECT p.product_category_name, count(*) AS number_of_orders
FROM order_items i JOIN products p USING (product_id)
GROUP BY p.product_category_name ORDER BY number_of_orders DESC, p.product_category_name ASC NULLS LAST LIMIT 1
"""

CATEGORY_REVIEW_SCORE = f"""
SELECT p.product_category_name, avg({_NUM}) AS average_review_score
FROM order_items i JOIN products p USING (product_id) JOIN shop_orders o ON i.order_id = o.order_id
JOIN order_reviews r ON i.order_id = r.order_id
GROUP BY p.product_category_name
"""

SELLER_REVENUE = """
SELECT seller_id, CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS total_sales FROM order_items GROUP BY seller_id
"""

SELLER_ORDER_COUNT = "SELECT seller_id, count(*) AS number_of_orders FROM order_items GROUP BY seller_id"

PRODUCT_SALES_AND_SCORE = f"""
WITH units AS (SELECT product_id, count(*) AS units_sold FROM order_items GROUP BY product_id),
score AS (SELECT i.product_id, avg({_NUM}) AS avg_review_score
          FROM order_items i JOIN order_reviews r USING (order_id) GROUP BY i.product_id)
SELECT u.product_id, u.units_sold, s.avg_review_score FROM units u LEFT JOIN score s USING (product_id)
"""

DELIVERY_PERFORMANCE = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id,
       CAST(CAST(o.order_delivered_carrier_date AS DATE) - CAST(i.shipping_limit_date AS DATE) AS INTEGER) AS delay_days,
       CAST(o.order_delivered_carrier_date AS DATE) - CAST(i.shipping_limit_date AS DATE) > 0 AS is_late
FROM order_items i JOIN shop_orders o USING (order_id) WHERE o.order_delivered_carrier_date IS NOT NULL
"""

SELLER_DELIVERY_LATENESS = f"""
WITH d AS ({DELIVERY_PERFORMANCE})
SELECT seller_id, count(*) AS n_lines, count(*) FILTER (WHERE is_late) AS n_late, avg(delay_days) AS avg_delay_days
FROM d GROUP BY seller_id
"""

COUNTRY_REVENUE = """
SELECT c.customer_country, CAST(sum(i.price + i.freight_value) AS DECIMAL(38,2)) AS total_sales,
       count(DISTINCT i.order_id) AS n_orders
FROM order_items i JOIN shop_orders o USING (order_id) JOIN shop_customers c ON o.customer_trx_id = c.customer_trx_id
GROUP BY c.customer_country
"""

SELLER_RANKING = """
WITH s AS (SELECT seller_id, CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS total_sales,
                  count(DISTINCT order_id) AS n_orders FROM order_items GROUP BY seller_id)
SELECT seller_id, total_sales, n_orders,
       CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST, n_orders DESC) AS INTEGER) AS rank
FROM s
"""

SHOP_ORDERS_CLEAN = f"""
SELECT DISTINCT order_id, customer_trx_id, order_status, {_TS} AS purchase_ts, order_delivered_carrier_date
FROM shop_orders WHERE {_TS} IS NOT NULL
"""

ORDER_REVIEWS_CLEAN = f"""
SELECT DISTINCT review_id, order_id, {_DIGITS} AS review_score, review_creation_date
FROM order_reviews WHERE {_DIGITS} IS NOT NULL
"""

CUSTOMER_SEGMENT_FEATURES = f"""
WITH {_USABLE},
first AS (SELECT order_id, min(ts) AS ts, arg_min(customer_trx_id, (ts, customer_trx_id)) AS customer_trx_id
          FROM usable GROUP BY order_id),
vals AS (SELECT order_id, sum(price + coalesce(freight_value, 0)) AS value
         FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
j AS (SELECT f.customer_trx_id, f.ts, coalesce(v.value, 0) AS value FROM first f LEFT JOIN vals v USING (order_id))
SELECT customer_trx_id, count(*) AS n_orders, CAST(avg(value) AS DOUBLE) AS avg_order_value,
       CASE WHEN count(*) > 1 THEN epoch(max(ts) - min(ts)) / 86400.0 / (count(*) - 1) END AS avg_days_between
FROM j GROUP BY customer_trx_id
"""

# Column names and types of the five shop tables as stored, with DuckDB's type names
# spelled as Spark spells them.
SHOP_TABLE_SCHEMAS = """
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE WHEN data_type = 'VARCHAR' THEN 'string'
            WHEN data_type = 'INTEGER' THEN 'int'
            WHEN data_type = 'BIGINT' THEN 'bigint'
            WHEN data_type = 'SMALLINT' THEN 'smallint'
            WHEN data_type = 'DOUBLE' THEN 'double'
            WHEN data_type = 'FLOAT' THEN 'float'
            WHEN data_type = 'BOOLEAN' THEN 'boolean'
            WHEN data_type = 'DATE' THEN 'date'
            WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN data_type = 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('shop_orders', 'shop_customers', 'order_items', 'products', 'order_reviews')
"""

SHOP_ORDERS_QUARANTINE = f"""
SELECT *, CASE WHEN order_purchase_timestamp IS NULL OR order_purchase_timestamp = '' THEN 'missing'
               WHEN NOT regexp_full_match(order_purchase_timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
                    THEN 'layout'
               ELSE 'impossible_time' END AS reason
FROM shop_orders WHERE {_TS} IS NULL
"""

ORDER_REVIEWS_QUARANTINE = f"""
SELECT *, CASE WHEN review_score IS NULL THEN 'missing' ELSE 'not_digits' END AS reason
FROM order_reviews WHERE {_DIGITS} IS NULL
"""

SELLER_MONTHLY_LATENESS = f"""
WITH {_USABLE},
d AS (SELECT i.seller_id, CAST(year(o.ts) AS INTEGER) AS year, CAST(month(o.ts) AS INTEGER) AS month,
             date_diff('day', CAST(i.shipping_limit_date AS DATE), CAST(o.order_delivered_carrier_date AS DATE)) AS delay
      FROM order_items i JOIN usable o USING (order_id) WHERE o.order_delivered_carrier_date IS NOT NULL)
SELECT seller_id, year, month, count(*) AS n_lines, count(*) FILTER (WHERE delay > 0) AS n_late,
       avg(delay) AS avg_delay_days
FROM d GROUP BY seller_id, year, month
"""

# Segment rule with the default thresholds: mean order value 250, 60 days between purchases.
CUSTOMER_SEGMENTS = f"""
WITH f AS ({CUSTOMER_SEGMENT_FEATURES})
SELECT *, CASE WHEN n_orders = 1 THEN 'one_time'
               WHEN avg_order_value >= 250 AND avg_days_between <= 60 THEN 'loyal_big_spender'
               WHEN avg_days_between <= 60 THEN 'frequent'
               WHEN avg_order_value >= 250 THEN 'big_spender'
               ELSE 'occasional' END AS segment
FROM f
"""
