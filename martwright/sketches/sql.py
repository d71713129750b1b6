"""DuckDB reference queries that compute the exact values the sketches estimate."""

from __future__ import annotations

from martwright.operators.sql import DATED_FACTS, SALES

TRAILING_BUYERS = f"""
WITH {DATED_FACTS}
SELECT date_, count(DISTINCT user_sk) FILTER (order_date = date_) AS buyers_1d,
       count(DISTINCT user_sk) FILTER (order_date > date_ - 7) AS buyers_7d, count(DISTINCT user_sk) AS buyers_28d
FROM calendar LEFT JOIN dated_facts ON order_date BETWEEN date_ - 27 AND date_ GROUP BY date_"""

SORTED_REVENUES = f"""
WITH {SALES}
SELECT category, date_trunc('month', order_date)::DATE AS month_start, list(revenue ORDER BY revenue) AS revenues
FROM sales WHERE revenue IS NOT NULL GROUP BY ALL"""

ROWS_PER_KEY = """
SELECT drop_date, key_name, key_value, count(*) AS key_rows,
       sum(count(*)) OVER (PARTITION BY drop_date, key_name) AS total_rows
FROM order_drops UNPIVOT (key_value FOR key_name IN (user_id, product_id)) GROUP BY drop_date, key_name, key_value"""

LOADED_IDS = """
SELECT id AS order_id, count(*) AS deliveries, EXISTS (FROM stored_orders s WHERE s.order_id = id) AS is_loaded
FROM order_drops WHERE id IS NOT NULL GROUP BY id"""
