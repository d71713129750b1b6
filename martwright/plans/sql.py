"""DuckDB reference queries for the output of the load jobs."""

from __future__ import annotations

from martwright.functions.sql import to_date_key, from_date_key, sum_money, total
from martwright.operators.sql import (
    DATED_FACTS,
    FACT_COLUMNS,
    WATERMARK,
    NEW_FACTS,
    PRODUCT_COLUMNS,
    STORED_CTES,
    TYPED_ORDERS,
    TYPED_PRODUCTS,
    TYPED_USERS,
    USER_COLUMNS,
    USER_PRECEDENCE,
)
from martwright.quality.sql import FOLDER_INVENTORY, SCANNED_ORDERS, SHOP_DROPS

_DROPS = """
drops AS (SELECT drop_date FROM user_drops UNION SELECT drop_date FROM product_drops
          UNION SELECT drop_date FROM order_drops)"""
PENDING_DROPS = f"FROM drops WHERE coalesce(drop_date > {WATERMARK}, true)"


def build_load_ctes(days: str, stored: str = "true") -> str:
    """Build CTEs for the rows produced by loading ``days`` in order. ``stored`` filters the existing dimension keys."""
    return f"""{_DROPS}, {STORED_CTES}, {TYPED_USERS}, {TYPED_PRODUCTS}, {TYPED_ORDERS},
days AS ({days}),
loaded_users AS (FROM typed_users SEMI JOIN days USING (drop_date)),
loaded_versions AS (FROM product_versions SEMI JOIN days USING (drop_date)),
loaded_facts AS (
    FROM (SELECT o.*, coalesce(u.user_sk, uk.user_sk) AS user_sk, coalesce(p.product_sk, pk.product_sk) AS product_sk
          FROM (FROM typed_orders SEMI JOIN days USING (drop_date)) o
          ASOF LEFT JOIN loaded_users u ON o.user_id = u.user_id AND o.drop_date >= u.drop_date
          ASOF LEFT JOIN loaded_versions p ON o.product_id = p.product_id AND o.drop_date >= p.drop_date
          LEFT JOIN (FROM user_keys WHERE {stored}) uk ON o.user_id = uk.user_id
          LEFT JOIN (FROM product_keys WHERE {stored}) pk ON o.product_id = pk.product_id)
    WHERE user_sk IS NOT NULL AND product_sk IS NOT NULL)"""


_TABLE_SIZES = f"""
users_then AS (
    SELECT DISTINCT d.drop_date, user_id FROM days d JOIN loaded_users u ON u.drop_date <= d.drop_date),
versions_then AS (
    SELECT d.drop_date, product_id, product_sk, max(v.drop_date) AS last_seen
    FROM days d JOIN loaded_versions v ON v.drop_date <= d.drop_date GROUP BY ALL),
products_then AS (
    SELECT drop_date, if(latest IS NULL, is_current = 1, product_sk = latest) AS is_current
    FROM (SELECT drop_date, product_id, product_sk, is_current FROM days, stored_products
          UNION ALL
          SELECT drop_date, product_id, product_sk, 0
          FROM versions_then ANTI JOIN stored_products USING (product_id, product_sk))
    LEFT JOIN (SELECT drop_date, product_id, arg_max(product_sk, last_seen) AS latest
               FROM versions_then GROUP BY ALL) USING (drop_date, product_id)),
facts_then AS (
    SELECT drop_date, {from_date_key("date_sk")} AS order_date
    FROM (SELECT drop_date, date_sk FROM days, stored_orders
          UNION ALL SELECT d.drop_date, date_sk FROM days d JOIN loaded_facts f ON f.drop_date <= d.drop_date)),
sizes AS (
    SELECT drop_date,
        (SELECT count(*) FROM users_then t WHERE t.drop_date = d.drop_date)
            + (SELECT count(*) FROM stored_users s WHERE NOT EXISTS (
                   FROM users_then t WHERE t.drop_date = d.drop_date AND t.user_id = s.user_id)) AS user_rows,
        (SELECT count(*) FROM products_then t WHERE t.drop_date = d.drop_date) AS product_rows,
        (SELECT count(*) FROM products_then t WHERE t.drop_date = d.drop_date AND is_current) AS current_product_rows,
        (SELECT count(*) FROM facts_then t WHERE t.drop_date = d.drop_date) AS fact_rows,
        coalesce((SELECT max(order_date) - min(order_date) + 1 FROM facts_then t WHERE t.drop_date = d.drop_date), 1)
            AS calendar_days
    FROM days d)"""

MERGED_USERS = f"""
WITH {STORED_CTES}, {TYPED_USERS}
SELECT {USER_COLUMNS} FROM latest_users
UNION ALL
SELECT {USER_COLUMNS} FROM old_users ANTI JOIN latest_users USING (user_id)"""

MERGED_PRODUCTS = f"""
WITH {STORED_CTES}, {TYPED_PRODUCTS},
added AS (
    SELECT {PRODUCT_COLUMNS}, 0 AS is_current
    FROM product_versions ANTI JOIN old_products USING (product_id, product_sk)
    QUALIFY row_number() OVER (PARTITION BY product_id, product_sk ORDER BY drop_date) = 1),
latest AS (SELECT product_id, arg_max(product_sk, drop_date) AS latest_sk FROM product_versions GROUP BY ALL)
SELECT {PRODUCT_COLUMNS},
       CASE WHEN latest_sk IS NULL THEN is_current WHEN product_sk = latest_sk THEN 1 ELSE 0 END AS is_current
FROM (FROM old_products UNION ALL BY NAME FROM added) LEFT JOIN latest USING (product_id)"""

APPENDED_FACTS = f"""
WITH {NEW_FACTS}
SELECT {FACT_COLUMNS} FROM stored_orders UNION ALL SELECT {FACT_COLUMNS} FROM new_facts"""

CALENDAR_DAYS = f"""
WITH {DATED_FACTS}
SELECT {to_date_key("date_")} AS date_sk, date_, year(date_)::INT AS "year", quarter(date_)::INT AS "quarter",
       month(date_)::INT AS "month", monthname(date_) AS month_name, isodow(date_)::INT AS day_of_week,
       dayname(date_) AS day_name_of_week, day(date_)::INT AS "day"
FROM (FROM calendar UNION ALL SELECT DATE '9999-01-01' WHERE NOT EXISTS (FROM calendar))"""

NEXT_DROPS = f"""
WITH {_DROPS},
records AS (
    FROM etl_metadata UNION ALL SELECT 'sales', NULL WHERE 'sales' NOT IN (SELECT etl_name FROM etl_metadata)),
chosen AS (
    SELECT *, (SELECT min(drop_date) FROM drops WHERE coalesce(drop_date > loaded_until, true)) AS next_date
    FROM records)
SELECT etl_name, loaded_until, next_date IS NULL AS nodata, next_date,
       'data/raw/sales/' || next_date || '/users.csv' AS users_csv,
       'data/raw/sales/' || next_date || '/products.csv' AS products_csv,
       'data/raw/sales/' || next_date || '/orders.csv' AS orders_csv
FROM chosen"""

COMMITTED_MARKS = """
WITH committed AS (
    SELECT unnest(['sales', 'sales_outlets']) AS etl_name, max(drop_date) AS loaded_until
    FROM order_drops HAVING count(*) > 0)
FROM committed UNION ALL FROM etl_metadata ANTI JOIN committed USING (etl_name)"""

NEXT_DROP_FACTS = f"""
WITH {build_load_ctes(f"{PENDING_DROPS} ORDER BY drop_date LIMIT 1")}
SELECT {FACT_COLUMNS}, drop_date AS loaded_until FROM loaded_facts"""

CAUGHT_UP_FACTS = f"""
WITH {build_load_ctes(PENDING_DROPS)}
SELECT {FACT_COLUMNS} FROM stored_orders UNION ALL SELECT {FACT_COLUMNS} FROM loaded_facts"""

BOOTSTRAPPED_STAR = f"""
WITH {build_load_ctes("FROM drops", stored="false")},
dimension AS (
    SELECT product_sk, price, category,
           (product_sk = arg_max(product_sk, drop_date) OVER (PARTITION BY product_id))::INT AS is_current
    FROM product_versions QUALIFY row_number() OVER (PARTITION BY product_sk ORDER BY drop_date) = 1)
SELECT {FACT_COLUMNS}, email, zip, price, category, is_current, dayname({from_date_key("date_sk")}) AS day_name_of_week
FROM loaded_facts JOIN latest_users USING (user_sk) JOIN dimension USING (product_sk)"""

RELEASED_FACTS = f"""
WITH {STORED_CTES}, {TYPED_PRODUCTS}, {TYPED_ORDERS},
waited AS (
    SELECT o.*, uk.user_sk AS stored_user_sk, pk.product_sk AS stored_product_sk, user_since,
           greatest(drop_date, if(uk.user_sk IS NULL, user_since, NULL), if(pk.product_sk IS NULL, product_since, NULL))
               AS loaded_on
    FROM typed_orders o
    LEFT JOIN user_keys uk USING (user_id)
    LEFT JOIN product_keys pk USING (product_id)
    LEFT JOIN (SELECT id AS user_id, min(drop_date) AS user_since FROM user_drops GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT id AS product_id, min(drop_date) AS product_since FROM product_drops GROUP BY ALL)
        USING (product_id)),
released AS (
    SELECT w.*, if(user_since <= loaded_on, md5(user_id::TEXT), stored_user_sk) AS user_sk,
           coalesce(v.product_sk, stored_product_sk) AS product_sk
    FROM waited w ASOF LEFT JOIN product_versions v ON w.product_id = v.product_id AND w.loaded_on >= v.drop_date)
SELECT {FACT_COLUMNS}, drop_date, loaded_on FROM released
WHERE loaded_on > drop_date AND user_sk IS NOT NULL AND product_sk IS NOT NULL"""

RESTART_REPORT = f"""
WITH {build_load_ctes(PENDING_DROPS)}, {_TABLE_SIZES}
SELECT drop_date,
       ['users', 'products', 'orders', 'calendar'][(row_number() OVER in_order - 1) % 4 + 1] AS stopped_after,
       coalesce(lag(drop_date) OVER in_order, {WATERMARK}) AS mark_after_stop, drop_date AS mark_after_restart,
       user_rows, product_rows, current_product_rows, fact_rows, calendar_days
FROM sizes WINDOW in_order AS (ORDER BY drop_date)"""

OVERLAP_REPORT = f"""
WITH {build_load_ctes(f"{PENDING_DROPS} ORDER BY drop_date LIMIT 1")}, {_TABLE_SIZES}
SELECT drop_date, 1 AS commits_accepted, 1 AS commits_refused, drop_date AS loaded_until,
       user_rows, product_rows, fact_rows
FROM sizes"""

SHOP_FACTS = f"""
WITH {STORED_CTES}
SELECT base, drop_date, md5(order_id::TEXT) AS order_sk, {to_date_key("created_at")} AS date_sk,
       user_sk, product_sk, order_id, discount, quantity
FROM ({SCANNED_ORDERS})
JOIN ({FOLDER_INVENTORY}) ON loadable AND path = base || '/' || drop_date || '/orders.csv'
JOIN user_keys USING (user_id) JOIN product_keys USING (product_id)
WHERE order_id IS NOT NULL"""

CATEGORY_TOTALS = f"""
SELECT date_sk, category, count(*) AS order_count, {total("quantity")} AS units, {sum_money("discount")} AS discounts,
       {sum_money("price::DECIMAL(38, 2) * quantity - coalesce(discount, 0)")} AS revenue
FROM ({APPENDED_FACTS})
LEFT JOIN (SELECT product_sk, max(price) AS price, max(category) AS category FROM stored_products GROUP BY ALL)
    USING (product_sk)
GROUP BY date_sk, category"""

NAMED_DROP_FACTS = f"""
WITH {build_load_ctes("FROM drops ORDER BY drop_date DESC LIMIT 1")}
SELECT f.*, d.drop_date AS loaded_until,
       (SELECT count(*) FROM ({PENDING_DROPS}) p WHERE p.drop_date < d.drop_date)::INT AS skipped_drops
FROM (SELECT {FACT_COLUMNS} FROM stored_orders UNION ALL SELECT {FACT_COLUMNS} FROM loaded_facts) f, days d"""

SALES_AFTER_EACH_DROP = f"""
WITH {build_load_ctes(PENDING_DROPS)},
facts_then AS (
    SELECT d.drop_date AS loaded_until, {FACT_COLUMNS} FROM days d, stored_orders
    UNION ALL SELECT d.drop_date, {FACT_COLUMNS} FROM days d JOIN loaded_facts f ON f.drop_date <= d.drop_date),
delivered_then AS (
    SELECT d.drop_date AS loaded_until, user_id, user_sk, state
    FROM days d JOIN loaded_users u ON u.drop_date <= d.drop_date
    QUALIFY row_number() OVER (PARTITION BY d.drop_date, user_id ORDER BY u.drop_date DESC, {USER_PRECEDENCE}) = 1),
users_then AS (
    SELECT loaded_until, user_sk, max(state) AS state
    FROM (FROM delivered_then UNION ALL
          FROM (SELECT drop_date AS loaded_until, user_id, user_sk, state FROM days, stored_users)
          ANTI JOIN delivered_then USING (loaded_until, user_id))
    GROUP BY ALL),
versions_then AS (
    SELECT d.drop_date AS loaded_until, product_id, product_sk, category, v.drop_date
    FROM days d JOIN loaded_versions v ON v.drop_date <= d.drop_date),
products_then AS (
    SELECT loaded_until, product_sk, max(category) AS category,
           max(if(latest IS NULL, is_current, (product_sk = latest)::INT)) AS is_current
    FROM (SELECT drop_date AS loaded_until, product_id, product_sk, category, is_current FROM days, stored_products
          UNION ALL
          SELECT loaded_until, product_id, product_sk, category, 0
          FROM versions_then ANTI JOIN stored_products USING (product_id, product_sk))
    LEFT JOIN (SELECT loaded_until, product_id, arg_max(product_sk, drop_date) AS latest
               FROM versions_then GROUP BY ALL) USING (loaded_until, product_id)
    GROUP BY ALL)
SELECT loaded_until, year({from_date_key("date_sk")})::INT AS "year", state, category, count(*) AS order_count,
       count(*) FILTER (is_current = 1) AS current_count, {total("quantity")} AS units
FROM facts_then
LEFT JOIN users_then USING (loaded_until, user_sk) LEFT JOIN products_then USING (loaded_until, product_sk)
GROUP BY 1, 2, 3, 4"""

CONSOLIDATED_FACTS = f"""
WITH {SHOP_DROPS}, {build_load_ctes("FROM drops")}
SELECT base, drop_date, {FACT_COLUMNS}, email, zip, price, vendor, is_current
FROM loaded_facts
LEFT JOIN (SELECT user_sk, max(email) AS email, max(zip) AS zip FROM ({MERGED_USERS}) GROUP BY ALL) USING (user_sk)
LEFT JOIN (SELECT product_sk, max(price) AS price, max(vendor) AS vendor, max(is_current) AS is_current
           FROM ({MERGED_PRODUCTS}) GROUP BY ALL) USING (product_sk)"""
