"""Martwright: load, repair and analyse a star-schema sales warehouse on Spark."""

from martwright.operators.star import Star
from martwright.plans.catch_up import catch_up
from martwright.plans.in_catalog import catch_up_in_catalog
from martwright.plans.receipts import ChangedDelivery
from martwright.plans.runs import run_drop, run_next
from martwright.session import build_session
from martwright.sinks.database import Database
from martwright.sinks.warehouse import PublishConflict, Warehouse, WarehouseError
from martwright.sources.landing import Delivery, Landing, UnusableDelivery

__version__ = "0.2.0"

__all__ = [
    "ChangedDelivery",
    "Database",
    "Delivery",
    "Landing",
    "PublishConflict",
    "Star",
    "UnusableDelivery",
    "Warehouse",
    "WarehouseError",
    "build_session",
    "catch_up",
    "catch_up_in_catalog",
    "run_drop",
    "run_next",
]
