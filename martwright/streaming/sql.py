"""DuckDB queries that compute each streaming job's final table in a single batch over all drops."""

from __future__ import annotations

from martwright.functions.sql import round_to_decimal, total
from martwright.operators.sql import (
    FACT_COLUMNS,
    NEW_FACTS,
    PRODUCT_COLUMNS,
    TIMED_ORDERS,
    TYPED_PRODUCTS,
    TYPED_USERS,
    order_desc_sql,
)

USER_DIMENSION = f"WITH {TYPED_USERS} SELECT * FROM latest_users"

PRODUCT_DIMENSION = f"""
WITH {TYPED_PRODUCTS}
SELECT {PRODUCT_COLUMNS},
       (product_sk = arg_max(product_sk, drop_date) OVER (PARTITION BY product_id))::INT AS is_current
FROM product_versions QUALIFY row_number() OVER (PARTITION BY product_sk ORDER BY drop_date) = 1"""

ORDER_FACTS = f"WITH {NEW_FACTS} SELECT {FACT_COLUMNS} FROM new_facts"

DISTINCT_ORDERS = f"""
WITH {TIMED_ORDERS}
SELECT id AS order_id, ordered_at AS created_at, user_id, product_id, discount, quantity, min(drop_date) AS first_drop
FROM timed_orders WHERE id IS NOT NULL GROUP BY ALL"""

DAILY_SUMMARY = f"""
WITH {TIMED_ORDERS},
latest AS (
    FROM timed_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY {order_desc_sql("drop_date", "order_day", "product_id", "quantity")}) = 1)
SELECT order_day, product_id, count(*) AS order_count, {total("quantity")} AS units
FROM latest WHERE order_day IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""

CLOSED_DAYS = f"""
WITH {TIMED_ORDERS},
cut_offs AS (
    SELECT drop_date, max(max(ordered_at)) OVER (ORDER BY drop_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      - INTERVAL 7 DAY AS cut_off
    FROM timed_orders GROUP BY drop_date),
judged AS (
    SELECT *, coalesce(order_day + INTERVAL 1 DAY <= cut_off, false) AS is_late
    FROM timed_orders JOIN cut_offs USING (drop_date) WHERE ordered_at IS NOT NULL)
SELECT order_day, count(*) FILTER (NOT is_late) AS order_count, {total("if(is_late, 0, quantity)")} AS units,
       count(*) FILTER (is_late) AS late_count
FROM judged GROUP BY order_day"""

SESSIONS = f"""
WITH {TIMED_ORDERS},
marked AS (
    SELECT *,
           ordered_at > lag(ordered_at) OVER (PARTITION BY user_id ORDER BY ordered_at) + INTERVAL 30 MINUTE
               AS is_start
    FROM timed_orders WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY user_id ORDER BY ordered_at) AS number FROM marked)
SELECT user_id, min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at, count(*) AS order_count,
       {total("quantity")} AS units
FROM numbered GROUP BY user_id, number"""

PRICE_ALERTS = f"""
WITH {TYPED_PRODUCTS},
prices AS (
    FROM (SELECT product_id, drop_date, created_at, {round_to_decimal("price", "DECIMAL(13, 3)")} AS new_price
          FROM typed_products)
    WHERE new_price > 0
    QUALIFY row_number() OVER (PARTITION BY product_id, drop_date ORDER BY {order_desc_sql("created_at", "new_price")}) = 1)
SELECT product_id, drop_date, lag(drop_date) OVER w AS previous_drop, lag(new_price) OVER w AS old_price, new_price,
       if(new_price > old_price, 'up', 'down') AS direction
FROM prices WINDOW w AS (PARTITION BY product_id ORDER BY drop_date)
QUALIFY abs(new_price - old_price) >= 0.2 * old_price"""

SIGNUP_ORDERS = f"""
WITH {TYPED_USERS}, {TIMED_ORDERS}
SELECT DISTINCT user_id, u.created_at AS signed_up_at, id AS order_id, ordered_at,
       (epoch_us(ordered_at) - epoch_us(u.created_at)) // 1000000 AS seconds_after
FROM typed_users u JOIN timed_orders USING (user_id)
WHERE id IS NOT NULL AND ordered_at >= u.created_at AND ordered_at < u.created_at + INTERVAL 168 HOUR"""
