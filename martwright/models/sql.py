"""DuckDB SQL for category price elasticity, the only model with a closed-form solution."""

CATEGORY_ELASTICITY = """
WITH observed AS (
    SELECT *, ln(price) - avg(ln(price)) OVER w AS x, ln(units) - avg(ln(units)) OVER w AS y
    FROM (SELECT id AS product_id, drop_date, max(price) AS price FROM product_drops
          WHERE price BETWEEN 0.01 AND 10000 GROUP BY ALL)
    JOIN (SELECT product_id, drop_date, sum(quantity) AS units FROM order_drops WHERE quantity > 0 GROUP BY ALL)
        USING (product_id, drop_date)
    WINDOW w AS (PARTITION BY product_id) QUALIFY count(DISTINCT price) OVER w > 1)
SELECT category, count(DISTINCT product_id) AS products, count(*) AS observations, sum(x * y) / sum(x * x) AS elasticity
FROM observed
JOIN (SELECT id AS product_id, min(category) AS category FROM product_drops WHERE category != '' GROUP BY id)
    USING (product_id)
GROUP BY category"""
