"""DuckDB reference queries for the individual load stages."""

from __future__ import annotations

from martwright.operators.sql import (
    DATED_FACTS,
    PRODUCT_COLUMNS,
    STORED_CTES,
    TYPED_PRODUCTS,
    TYPED_USERS,
)
from martwright.plans import sql as plans
from martwright.schema import USERS
from martwright.streaming import sql as streaming

USERS_AS_READ = f"""
SELECT id, {", ".join(f"nullif({name}, '') AS {name}" for name in USERS.columns if name != "id")}, drop_date
FROM user_drops"""

USERS_AS_TYPED = f"WITH {TYPED_USERS} SELECT * FROM typed_users"

PRODUCTS_AS_KEYED = (
    f"WITH {TYPED_PRODUCTS} SELECT {PRODUCT_COLUMNS}, drop_date FROM product_versions"
)

RETAINED_USERS = (
    f"WITH {STORED_CTES} SELECT * FROM old_users ANTI JOIN user_drops ON user_id = id"
)

ADDED_VERSIONS = f"""
WITH {TYPED_PRODUCTS}
SELECT product_sk, product_id, price, min(drop_date) AS drop_date
FROM product_versions ANTI JOIN stored_products USING (product_id, product_sk) GROUP BY ALL"""

EXPIRED_VERSIONS = f"""
WITH {STORED_CTES}, {TYPED_PRODUCTS}
SELECT {PRODUCT_COLUMNS}, 0 AS is_current FROM old_products
JOIN (SELECT product_id, arg_max(product_sk, drop_date) AS latest FROM product_versions GROUP BY ALL) USING (product_id)
WHERE old_products.is_current = 1 AND product_sk IS DISTINCT FROM latest"""

UNTOUCHED_PRODUCTS = f"WITH {STORED_CTES} SELECT * FROM old_products ANTI JOIN product_drops ON product_id = id"

ORDERS_WITH_USER = f"""
WITH {STORED_CTES} SELECT id AS order_id, drop_date, user_id, user_sk FROM order_drops JOIN user_keys USING (user_id)"""

ORDERS_WITH_PRODUCT = f"""
WITH {STORED_CTES}
SELECT id AS order_id, drop_date, product_id, product_sk FROM order_drops JOIN product_keys USING (product_id)"""

FACT_DAY_SPAN = f"WITH {DATED_FACTS} SELECT min(order_date) AS first_day, max(order_date) AS last_day FROM dated_facts"

# A dry run must show exactly what the job would publish.
MERGED_USERS = plans.MERGED_USERS
MERGED_PRODUCTS = plans.MERGED_PRODUCTS
CALENDAR_DAYS = plans.CALENDAR_DAYS
NEW_FACTS = streaming.ORDER_FACTS
