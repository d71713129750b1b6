"""Queries that fit and evaluate the models on an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.models.anomalies import score_orders
from martwright.models.elasticity import estimate_category_elasticity
from martwright.models.forecast import category_forecast
from martwright.models.recommendations import extract_purchases, recommend
from martwright.models.repeat_purchase import predict_repeat_purchases
from martwright.models.segments import segment_buyers
from martwright.operators.facts import split_latest_drop
from martwright.schema import ORDERS, PRODUCTS, USERS
from martwright.sources.archive import Archive


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    archive = Archive(spark, folder)
    return estimate_category_elasticity(archive.drops(ORDERS), archive.drops(PRODUCTS))


def forecast_category_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each category's daily orders for the last four weeks, using only earlier data."""
    return category_forecast(Archive(spark, folder).star())


def predict_repeat_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's predicted probability of ordering in the last 90 days, with the actual outcome."""
    return predict_repeat_purchases(Archive(spark, folder).star())


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(Archive(spark, folder).star())


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten new products per customer, holding out the latest drop as a test set."""
    training_orders, _ = split_latest_drop(Archive(spark, folder).drops(ORDERS))
    return recommend(extract_purchases(training_orders))


def score_unusual_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Score each order in the latest drop against baselines from all earlier drops."""
    archive = Archive(spark, folder)
    past_orders, latest_orders = split_latest_drop(archive.drops(ORDERS))
    return score_orders(
        past_orders, latest_orders, archive.drops(USERS), archive.drops(PRODUCTS)
    )
