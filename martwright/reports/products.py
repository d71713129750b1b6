"""Reports on products, vendors and discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import sum_money, total
from martwright.functions.text import normalize_text
from martwright.operators.joins import join_dimension
from martwright.operators.ranking import with_running_totals
from martwright.operators.star import REVENUE, Star
from martwright.operators.winners import min_row_per_key
from martwright.scratch import materialize


def best_sellers(star: Star, places: int = 10) -> DataFrame:
    """Return the top ``places`` products by revenue per category and quarter, summed across product versions.

    Spark applies the limit within each task before the shuffle, so even a large category shuffles only its top rows.
    """
    period_columns = F.expr("year(order_date) AS year"), F.expr(
        "quarter(order_date) AS quarter"
    )
    sales = star.totals(*period_columns, product=["product_id", "category"]).filter(
        "product_id IS NOT NULL"
    )
    totals = sales.groupBy("year", "quarter", "category", "product_id").agg(
        total("units").alias("units"), sum_money("revenue").alias("revenue")
    )
    rank_expr = "row_number() OVER (PARTITION BY year, quarter, category ORDER BY revenue DESC, product_id) AS place"
    ranked = totals.selectExpr(
        "year", "quarter", "category", rank_expr, "product_id", "units", "revenue"
    )
    return ranked.filter(f"place <= {places}")


def vendor_totals(star: Star) -> DataFrame:
    """Aggregate orders, returns, products, buyers and revenue share by vendor name, normalized for case and spacing."""
    vendors = star.versions("product_id", "vendor", "price")
    vendors = vendors.withColumn(
        "vendor_key", normalize_text("regexp_replace(vendor, ' +', ' ')")
    ).drop("vendor")
    totals = (
        join_dimension(star.facts, vendors, "product_sk")
        .groupBy("vendor_key")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("count_if(quantity < 0) AS return_count"),
            F.expr("count(DISTINCT product_id) AS products"),
            F.expr("count(DISTINCT user_sk) AS buyers"),
            sum_money(REVENUE).alias("revenue"),
        )
    )
    totals = materialize(totals, "vendor-totals")
    total_revenue = totals.selectExpr(
        "if(sum(revenue) > 0, double(sum(revenue)), NULL)"
    ).scalar()
    return totals.withColumn("revenue_share", F.expr("double(revenue)") / total_revenue)


def abc_classes(star: Star, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Rank products by descending revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    sales = star.totals(product=["product_id"], where="quantity IS NOT NULL")
    by_product = sales.filter("product_id IS NOT NULL").groupBy("product_id")
    product_revenue = (
        by_product.agg(sum_money("revenue").alias("revenue"))
        .filter("revenue > 0")
        .selectExpr("*", "1L AS count")
    )
    ranked = with_running_totals(
        product_revenue, [F.desc("revenue"), "product_id"], ["count", "revenue"]
    )
    scaled_preceding_revenue = "(running_revenue - revenue) * 100"
    return ranked.selectExpr(
        "product_id",
        "running_count AS place",
        "revenue",
        "running_revenue AS cumulative_revenue",
        f"""CASE WHEN {scaled_preceding_revenue} < total_revenue * {a_percent} THEN 'A'
                 WHEN {scaled_preceding_revenue} < total_revenue * {b_percent} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def restated_sales(star: Star) -> DataFrame:
    """Compare historical sales with the same sales restated at each product's current category and price."""
    versions = star.versions("product_id", "category", "price", "is_current")
    current = min_row_per_key(
        versions.filter("is_current = 1 AND product_id IS NOT NULL"),
        ["product_id"],
        ["product_sk"],
    )
    current = current.filter("price IS NOT NULL").selectExpr(
        "product_id", "category AS current_category", "price AS current_price"
    )
    sales = star.totals(
        product=["product_id", "category"], where="quantity IS NOT NULL"
    ).filter("price IS NOT NULL")
    return (
        join_dimension(sales, current, "product_id", "inner", skewed_like=star.products)
        .groupBy(F.expr("category AS sold_category"), "current_category")
        .agg(
            total("order_count").alias("order_count"),
            total("if(price != current_price, order_count, 0)").alias("repriced_count"),
            sum_money("revenue").alias("revenue_as_sold"),
            sum_money("current_price * units - coalesce(discounts, 0)").alias(
                "revenue_restated"
            ),
        )
    )


def unsold_products(star: Star, days: int = 90) -> DataFrame:
    """Return current products with no sales of any version in the last ``days`` days, as of the latest sale overall."""
    last_sales = (
        star.dated_facts()
        .filter("quantity > 0")
        .groupBy("product_sk")
        .agg(F.expr("max(order_date) AS sold"))
    )
    last_sales = materialize(last_sales, "last-sales")
    versions = star.products.filter("product_id IS NOT NULL").select(
        "product_sk", "product_id", "title", "is_current"
    )
    products = (
        join_dimension(versions, last_sales, "product_sk")
        .groupBy("product_id")
        .agg(
            F.expr("bool_or(is_current = 1) AS is_listed"),
            F.expr("max(title) FILTER (WHERE is_current = 1) AS title"),
            F.expr("max(sold) AS last_sold"),
        )
    )
    with_idle_days = products.withColumn(
        "idle_days",
        F.datediff(last_sales.selectExpr("max(sold)").scalar(), "last_sold"),
    )
    return with_idle_days.filter(
        f"is_listed AND (last_sold IS NULL OR idle_days >= {days})"
    ).drop("is_listed")


def discount_uplift(star: Star) -> DataFrame:
    """Compute the mean order quantity with and without a discount, and the total discount amount, per category."""
    sales = star.facts.filter("quantity > 0").selectExpr(
        "*", "coalesce(discount > 0, false) AS discounted"
    )
    per_version = sales.groupBy("product_sk").agg(
        F.expr("count_if(NOT discounted) AS plain_orders"),
        F.expr("count_if(discounted) AS discounted_orders"),
        F.expr("sum(quantity) FILTER (WHERE NOT discounted) AS plain_units"),
        F.expr("sum(quantity) FILTER (WHERE discounted) AS discounted_units"),
        F.expr("sum(discount) FILTER (WHERE discounted) AS discounts"),
    )
    per_category = (
        per_version.join(star.versions("category"), "product_sk", "left")
        .groupBy("category")
        .agg(
            total("plain_orders").alias("plain_count"),
            total("discounted_orders").alias("discounted_count"),
            sum_money("discounts").alias("discount_total"),
            F.expr(
                "try_divide(sum(plain_units), sum(plain_orders)) AS plain_mean_units"
            ),
            F.expr(
                "try_divide(sum(discounted_units), sum(discounted_orders)) AS discounted_mean_units"
            ),
        )
    )
    return per_category.selectExpr(
        "*", "discounted_mean_units / plain_mean_units AS uplift"
    )
