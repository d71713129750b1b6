"""Report entry points. Each runs on an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.reports import customers, orders, products, revenue, snapshots
from martwright.schema import ORDERS
from martwright.sources.archive import Archive


def publish_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize the star schema into one wide table and publish it."""
    archive = Archive(spark, folder)
    return archive.keep(revenue.SALES_MART, revenue.build_sales_mart(archive.star()))


def revenue_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, units, discounts and revenue by month, with quarter, year and grand totals."""
    return revenue.calendar_rollup(Archive(spark, folder).star())


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily, rolling seven-day and year-to-date revenue for every calendar date."""
    return revenue.daily_trend(Archive(spark, folder).star())


def category_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's monthly revenue month over month and year over year."""
    return revenue.monthly_growth(Archive(spark, folder).star())


def weekday_sales_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's average units, pivoted by weekday."""
    return revenue.weekday_units(Archive(spark, folder).star())


def state_category_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and exact distinct buyer counts by state and category, with all subtotals."""
    return revenue.state_category_totals(Archive(spark, folder).star())


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue per category and quarter."""
    return products.best_sellers(Archive(spark, folder).star())


def vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each vendor's products, buyers, returns and revenue share."""
    return products.vendor_totals(Archive(spark, folder).star())


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.abc_classes(Archive(spark, folder).star())


def restate_sales_current(spark: SparkSession, folder: str) -> DataFrame:
    """Compare historical sales with the same sales restated at current categories and prices."""
    return products.restated_sales(Archive(spark, folder).star())


def idle_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return current products with no sales in the last 90 days."""
    return products.unsold_products(Archive(spark, folder).star())


def discount_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean order quantity with and without a discount, and the total discount amount, per category."""
    return products.discount_uplift(Archive(spark, folder).star())


def age_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales by the buyer's age band on the order date."""
    return customers.sales_by_age(Archive(spark, folder).star())


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each monthly signup cohort that orders in each month since signup."""
    return customers.cohort_retention(Archive(spark, folder).star())


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and revenue."""
    return customers.rfm_scores(Archive(spark, folder).star())


def buyer_growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, returned and lapsed buyers per month."""
    return customers.growth_accounting(Archive(spark, folder).star())


def customer_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's signup, first purchase, repeat purchase and first return dates."""
    return snapshots.milestones(Archive(spark, folder).star())


def monthly_product_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's sales and running totals for every month since its first sale."""
    return snapshots.product_months(Archive(spark, folder).star())


def quantity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose quantity is a high outlier for their product."""
    return orders.find_quantity_outliers(Archive(spark, folder).drops(ORDERS))


def daily_orders_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per local date in UTC, Los Angeles and Tokyo."""
    return orders.count_orders_by_local_day(Archive(spark, folder).drops(ORDERS))
