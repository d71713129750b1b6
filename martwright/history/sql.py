"""DuckDB queries for change feeds, validity periods and price histories."""

from __future__ import annotations

from martwright.functions.sql import parse_iso_timestamp, total
from martwright.operators.dimensions import USER_ATTRIBUTES
from martwright.operators.sql import (
    PRODUCT_COLUMNS,
    STORED_CTES,
    TIMED_ORDERS,
    TYPED_PRODUCTS,
    USER_PRECEDENCE,
)
from martwright.plans.sql import MERGED_PRODUCTS

_CHANGED_COLUMNS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER w, '{name}', NULL)"
    for name in USER_ATTRIBUTES
)

USER_CHANGES = f"""
WITH winners AS (
    FROM (SELECT id AS user_id, drop_date, true AS present, {parse_iso_timestamp("created_at")} AS created_at,
                 {", ".join(f"nullif({name}, '') AS {name}" for name in USER_ATTRIBUTES)}
          FROM user_drops WHERE id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY user_id, drop_date ORDER BY {USER_PRECEDENCE}) = 1),
grid AS (FROM (SELECT DISTINCT user_id FROM winners), (SELECT DISTINCT drop_date FROM user_drops)),
compared AS (
    SELECT user_id, drop_date, present, lag(present) OVER w AS was_present, count(present) OVER w AS deliveries,
           concat_ws(',', {_CHANGED_COLUMNS}) AS differing
    FROM grid LEFT JOIN winners USING (user_id, drop_date) WINDOW w AS (PARTITION BY user_id ORDER BY drop_date))
SELECT user_id, drop_date,
       CASE WHEN present AND deliveries = 1 THEN 'added' WHEN present AND was_present IS NULL THEN 'returned'
            WHEN present IS NULL AND was_present THEN 'missing' WHEN present AND differing != '' THEN 'changed'
       END AS change_type,
       if(change_type = 'changed', differing, NULL) AS changed_columns
FROM compared WHERE change_type IS NOT NULL"""

_CONTENTS = f"""{TYPED_PRODUCTS},
contents AS (SELECT *, struct_pack(price, title, category, vendor) AS content FROM product_winners)"""

PRODUCT_CHANGES = f"""
WITH {_CONTENTS},
grid AS (
    SELECT product_id, drop_date FROM (SELECT product_id, min(drop_date) AS first_drop FROM contents GROUP BY ALL)
    JOIN (SELECT DISTINCT drop_date FROM product_drops) ON drop_date >= first_drop)
SELECT g.product_id, g.drop_date,
       CASE WHEN n.product_id IS NULL THEN 'absent' WHEN p.product_id IS NULL THEN 'new'
            WHEN n.content IS NOT DISTINCT FROM p.content THEN 'unchanged'
            WHEN EXISTS (FROM contents e WHERE e.product_id = g.product_id AND e.drop_date < g.drop_date
                                           AND e.content IS NOT DISTINCT FROM n.content) THEN 'reverted'
            ELSE 'changed' END AS change_type,
       p.price AS old_price, n.price AS new_price
FROM grid g
LEFT JOIN contents n ON g.product_id = n.product_id AND g.drop_date = n.drop_date
ASOF LEFT JOIN contents p ON g.product_id = p.product_id AND g.drop_date > p.drop_date"""

PRODUCT_PERIODS = f"""
WITH {_CONTENTS},
starts AS (
    FROM contents QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY product_id ORDER BY drop_date))
SELECT product_id, (row_number() OVER w)::INT AS version, price, title, category, vendor, drop_date AS valid_from,
       lead(drop_date) OVER w AS valid_to, (valid_to IS NULL)::INT AS is_current
FROM starts WINDOW w AS (PARTITION BY product_id ORDER BY drop_date)"""

ORDER_PRICES = f"""
WITH {TYPED_PRODUCTS}, {TIMED_ORDERS}
SELECT id AS order_id, drop_date, product_id, order_day,
       (SELECT price FROM product_winners p WHERE p.product_id = o.product_id AND p.drop_date <= o.order_day
        ORDER BY p.drop_date DESC LIMIT 1) AS price_at_order,
       (SELECT price FROM product_winners p WHERE p.product_id = o.product_id AND p.drop_date <= o.drop_date
        ORDER BY p.drop_date DESC LIMIT 1) AS price_at_load
FROM timed_orders o"""

UNITS_AROUND_CHANGES = f"""
WITH {TYPED_PRODUCTS}, {TIMED_ORDERS},
changes AS (
    SELECT product_id, drop_date, lag(price) OVER (PARTITION BY product_id ORDER BY drop_date) AS old_price,
           price AS new_price
    FROM product_winners WHERE isfinite(price) AND price > 0 QUALIFY old_price != new_price)
SELECT c.*, {total("if(order_day - c.drop_date BETWEEN -28 AND -1, quantity, 0)")} AS units_before,
       {total("if(order_day - c.drop_date BETWEEN 0 AND 27, quantity, 0)")} AS units_after
FROM changes c LEFT JOIN timed_orders o ON c.product_id = o.product_id AND quantity > 0
GROUP BY c.product_id, c.drop_date, old_price, new_price"""

PRODUCT_CHANGELOG = f"""
WITH {STORED_CTES}, merged AS ({MERGED_PRODUCTS})
SELECT change, count(*) AS copies, {PRODUCT_COLUMNS}, is_current
FROM (SELECT 'added' AS change, * FROM (FROM merged EXCEPT ALL FROM old_products)
      UNION ALL SELECT 'removed', * FROM (FROM old_products EXCEPT ALL FROM merged))
GROUP BY ALL"""

RETURNS_WITH_PURCHASES = f"""
WITH {TIMED_ORDERS},
latest AS (
    FROM timed_orders WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY drop_date DESC, ordered_at DESC, user_id DESC, product_id DESC, quantity DESC) = 1)
SELECT r.id AS order_id, r.drop_date, r.user_id, r.product_id, r.quantity, r.ordered_at AS returned_at,
       p.id AS purchase_order_id, p.ordered_at AS purchased_at, (r.order_day - p.order_day)::INT AS days_kept
FROM latest r LEFT JOIN latest p
    ON p.quantity > 0 AND p.ordered_at <= r.ordered_at AND p.user_id = r.user_id AND p.product_id = r.product_id
WHERE r.quantity < 0
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.ordered_at DESC, p.id DESC) = 1"""
