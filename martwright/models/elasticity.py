"""Price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prices outside this range, such as 0, -1 and 99999.99, are placeholders.
VALID_PRICE_RANGE = (0.01, 10_000.0)


def estimate_category_elasticity(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate each category's least-squares slope of log units on log price, with product fixed effects.

    Demeaning within each product absorbs its intercept, so the fit takes two aggregations regardless
    of the number of products. Only products that sold at two or more prices contribute.
    """
    min_price, max_price = VALID_PRICE_RANGE
    prices = products.groupBy(F.expr("id AS product_id"), "drop_date").agg(
        F.expr(
            f"max(price) FILTER (WHERE price >= {min_price}D AND price <= {max_price}D) AS price"
        ),
        F.expr("min(nullif(category, '')) AS category"),
    )
    sales = (
        orders.filter("quantity > 0")
        .groupBy("product_id", "drop_date")
        .agg(F.expr("sum(quantity) AS units"))
    )
    observations = prices.join(sales, ["product_id", "drop_date"], "left")
    product_stats = (
        observations.withColumn("price", F.expr("if(units IS NULL, NULL, price)"))
        .groupBy("product_id")
        .agg(
            F.expr("min(category) AS category"),
            F.expr("count(price) AS observations"),
            F.expr("min(price) < max(price) AS was_repriced"),
            F.expr("regr_sxy(ln(units), ln(price)) AS joint_variation"),
            F.expr("regr_sxx(ln(units), ln(price)) AS price_variation"),
        )
    )
    return (
        product_stats.filter("category IS NOT NULL AND was_repriced")
        .groupBy("category")
        .agg(
            F.expr("count(*) AS products"),
            F.expr("sum(observations) AS observations"),
            F.expr(
                "try_divide(sum(joint_variation), sum(price_variation)) AS elasticity"
            ),
        )
    )
