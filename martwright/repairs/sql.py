"""DuckDB reference queries for the expected output of the repair jobs."""

from __future__ import annotations

from martwright.functions.sql import sum_money, product_key, round_to_decimal, total
from martwright.operators.sql import (
    FACT_COLUMNS,
    WATERMARK,
    NEW_FACTS,
    PRODUCT_COLUMNS,
    STORED_CTES,
    TYPED_PRODUCTS,
    order_desc_sql,
)
from martwright.plans.sql import MERGED_PRODUCTS

CORRECTED_FACTS = f"""
WITH {NEW_FACTS}
SELECT {FACT_COLUMNS} FROM stored_orders ANTI JOIN new_facts USING (order_id)
UNION ALL
SELECT {FACT_COLUMNS} FROM new_facts QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY {order_desc_sql("drop_date", "date_sk", "quantity", "discount", "user_sk", "product_sk")}) = 1"""

BACKFILLED_FACTS = f"""
WITH {NEW_FACTS}
SELECT DISTINCT {FACT_COLUMNS} FROM new_facts ANTI JOIN stored_orders USING (order_id) WHERE drop_date <= {WATERMARK}"""

DEDUPLICATED_FACTS = f"""
SELECT {FACT_COLUMNS} FROM stored_orders
QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY {FACT_COLUMNS}) = 1"""

DAYS_AS_LOADED = f"""
WITH {NEW_FACTS}
SELECT date_sk, count(*) AS fact_rows, {total("quantity")} AS units, {sum_money("discount")} AS discounts,
       count(DISTINCT coalesce(drop_date::TEXT, 'stored'))::INT AS loads
FROM (FROM stored_orders UNION ALL BY NAME FROM new_facts) GROUP BY date_sk"""

ROLLED_BACK_PRODUCTS = f"""
WITH earlier_drops AS (FROM product_drops WHERE drop_date < (SELECT max(drop_date) FROM product_drops))
SELECT 'live' AS snapshot, * FROM ({MERGED_PRODUCTS.replace("product_drops", "earlier_drops")})
UNION ALL
SELECT 'undone', * FROM ({MERGED_PRODUCTS})"""

REPAIRED_FLAGS = """
WITH versions AS (
    SELECT product_id, product_sk, bool_or(is_current = 1)::INT AS was_current FROM stored_products
    WHERE product_id IS NOT NULL AND product_sk IS NOT NULL GROUP BY ALL)
SELECT product_id, product_sk, was_current, last_sold,
       (row_number() OVER (PARTITION BY product_id
                           ORDER BY was_current DESC, last_sold DESC NULLS LAST, product_sk) = 1)::INT AS is_current
FROM versions
LEFT JOIN (SELECT product_sk, max(date_sk) AS last_sold FROM stored_orders GROUP BY ALL) USING (product_sk)"""

MISSING_MEMBERS = "\nUNION ALL".join(f"""
SELECT '{member}' AS dimension, {member}_id AS member_id, md5({member}_id || '{key_suffix}') AS member_sk,
       min(drop_date) AS first_needed,
       (SELECT min(drop_date) FROM {member}_drops d WHERE d.id = o.{member}_id) AS resolved_on,
       count(*) AS waiting_orders
FROM order_drops o
WHERE {member}_id IS NOT NULL
  AND NOT EXISTS (FROM stored_{member}s s WHERE s.{member}_id = o.{member}_id)
  AND NOT EXISTS (FROM {member}_drops d WHERE d.id = o.{member}_id AND d.drop_date <= o.drop_date)
GROUP BY {member}_id""" for member, key_suffix in (("user", ""), ("product", "::::")))

ANONYMIZED_USERS = f"""
WITH {STORED_CTES},
recent AS (SELECT id FROM user_drops QUALIFY dense_rank() OVER (ORDER BY drop_date DESC) <= 2),
marked AS (
    SELECT *, user_id IS NOT NULL AND EXISTS (FROM recent) AND NOT EXISTS (FROM recent WHERE id = user_id) AS departed
    FROM old_users)
FROM marked WHERE NOT departed
UNION ALL BY NAME
SELECT user_sk, user_id, state, created_at, departed FROM marked WHERE departed"""

WIDENED_PRICES = f"""
WITH {TYPED_PRODUCTS},
exact AS (
    SELECT DISTINCT {product_key("product_id")} AS product_sk, {round_to_decimal("price", "DECIMAL(13, 3)")} AS exact_price
    FROM typed_products)
SELECT * EXCLUDE (exact_price) REPLACE (coalesce(exact_price, price::DECIMAL(13, 3)) AS price),
       price AS old_price, exact_price IS NOT NULL AS recovered
FROM ({MERGED_PRODUCTS}) LEFT JOIN exact USING (product_sk)"""

RESTORED_VERSIONS = f"""
WITH {STORED_CTES}, {TYPED_PRODUCTS},
lost AS (
    SELECT product_sk, count(*) AS orphan_facts FROM stored_orders ANTI JOIN stored_products USING (product_sk)
    WHERE product_sk IS NOT NULL GROUP BY ALL),
exported AS (
    FROM (SELECT {product_key("product_id")} AS product_sk, * REPLACE ({round_to_decimal("price", "DECIMAL(10, 0)")} AS price)
          FROM typed_products)
    QUALIFY row_number() OVER (
        PARTITION BY product_sk ORDER BY drop_date, {order_desc_sql("created_at", "title", "category", "vendor")}) = 1)
SELECT {PRODUCT_COLUMNS}, is_current, NULL::DATE AS found_in, 0::BIGINT AS orphan_facts FROM old_products
UNION ALL
SELECT {PRODUCT_COLUMNS}, 0, drop_date, orphan_facts FROM lost LEFT JOIN exported USING (product_sk)"""
