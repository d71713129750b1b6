"""DuckDB common table expressions for the operators, shared by the packages' SQL statements."""

from __future__ import annotations

from martwright.functions.sql import (
    to_date_key,
    parse_iso_date,
    parse_iso_timestamp,
    from_date_key,
    product_key,
    round_to_decimal,
    to_utc,
)

USER_COLUMNS = (
    "user_sk, user_id, name, email, address, city, state, zip, birth_date, created_at"
)
PRODUCT_COLUMNS = "product_sk, product_id, price, title, category, vendor, created_at"
FACT_COLUMNS = "order_sk, date_sk, user_sk, product_sk, order_id, discount, quantity"


def order_desc_sql(*columns: str) -> str:
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns)


USER_PRECEDENCE = order_desc_sql(
    "created_at", "name", "email", "address", "city", "state", "zip", "birth_date"
)

STORED_CTES = f"""
old_users AS (SELECT * REPLACE ({to_utc("created_at")} AS created_at) FROM stored_users),
old_products AS (SELECT * REPLACE ({to_utc("created_at")} AS created_at) FROM stored_products),
user_keys AS (SELECT user_id, min(user_sk) AS user_sk FROM stored_users WHERE user_sk IS NOT NULL GROUP BY ALL),
product_keys AS (
    SELECT product_id, min(product_sk) AS product_sk FROM stored_products
    WHERE is_current = 1 AND product_sk IS NOT NULL GROUP BY ALL)"""

TYPED_USERS = f"""
typed_users AS (
    SELECT md5(id::TEXT) AS user_sk, id AS user_id, nullif(name, '') AS name, nullif(email, '') AS email,
           nullif(address, '') AS address, nullif(city, '') AS city, nullif(state, '') AS state,
           nullif(zip, '') AS zip, {parse_iso_date("birth_date")} AS birth_date,
           {parse_iso_timestamp("created_at")} AS created_at, drop_date
    FROM user_drops WHERE id IS NOT NULL),
latest_users AS (
    FROM typed_users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY drop_date DESC, {USER_PRECEDENCE}) = 1)"""

TYPED_PRODUCTS = f"""
typed_products AS (
    SELECT id AS product_id, price, nullif(title, '') AS title, nullif(category, '') AS category,
           nullif(vendor, '') AS vendor, {parse_iso_timestamp("created_at")} AS created_at, drop_date
    FROM product_drops WHERE id IS NOT NULL),
product_winners AS (
    FROM typed_products QUALIFY row_number() OVER (PARTITION BY product_id, drop_date
        ORDER BY {order_desc_sql("created_at", "price", "title", "category", "vendor")}) = 1),
product_versions AS (
    SELECT {product_key("product_id")} AS product_sk, * REPLACE ({round_to_decimal("price", "DECIMAL(10, 0)")} AS price)
    FROM product_winners)"""

TIMED_ORDERS = f"""
timed_orders AS (
    SELECT *, ordered_at::DATE AS order_day
    FROM (SELECT *, {parse_iso_timestamp("created_at")} AS ordered_at FROM order_drops))"""

TYPED_ORDERS = f"""{TIMED_ORDERS},
typed_orders AS (
    SELECT md5(id::TEXT) AS order_sk, {to_date_key("order_day")} AS date_sk, id AS order_id, user_id, product_id,
           {round_to_decimal("discount", "DECIMAL(4, 2)")} AS discount, quantity, COLUMNS('^(drop_date|base)$')
    FROM timed_orders WHERE id IS NOT NULL)"""

NEW_FACTS = f"""{STORED_CTES}, {TYPED_ORDERS},
new_facts AS (
    SELECT {FACT_COLUMNS}, drop_date
    FROM typed_orders JOIN user_keys USING (user_id) JOIN product_keys USING (product_id))"""

WATERMARK = "(SELECT max(loaded_until) FROM etl_metadata WHERE etl_name = 'sales')"

DATED_FACTS = f"""
all_facts AS (SELECT *, {from_date_key("date_sk")} AS order_date FROM stored_orders),
dated_facts AS (FROM all_facts WHERE order_date IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS date_ FROM dated_facts)"""

SALES = f"""{DATED_FACTS},
versions AS (
    SELECT product_sk, max(product_id) AS product_id, max(price) AS price, max(title) AS title,
           max(category) AS category, max(vendor) AS vendor, max(is_current) AS is_current
    FROM stored_products WHERE product_sk IS NOT NULL GROUP BY ALL),
profiles AS (
    SELECT user_sk, max(user_id) AS user_id, max(city) AS city, max(state) AS state, max(birth_date) AS birth_date
    FROM stored_users GROUP BY ALL),
all_sales AS (
    SELECT *, price::DECIMAL(38, 2) * quantity - coalesce(discount, 0) AS revenue
    FROM all_facts LEFT JOIN versions USING (product_sk) LEFT JOIN profiles USING (user_sk)),
sales AS (FROM all_sales WHERE order_date IS NOT NULL)"""
