"""Alerts on sudden price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.numbers import round_to_decimal
from martwright.operators.dimensions import cast_products
from martwright.operators.winners import max_row_per_key
from martwright.schema import Table
from martwright.scratch import cached
from martwright.sinks.changes import append, replace
from martwright.sinks.warehouse import Warehouse
from martwright.streaming.runner import create_warehouse_writer

PRICE_TYPE = "decimal(13,3)"

LAST_PRICES = Table(
    "last_prices", {"product_id": "bigint", "drop_date": "date", "price": PRICE_TYPE}
)
PRICE_ALERTS = Table(
    "price_alerts",
    {
        "product_id": "bigint",
        "drop_date": "date",
        "previous_drop": "date",
        "old_price": PRICE_TYPE,
        "new_price": PRICE_TYPE,
        "direction": "string",
    },
)


def price_alerts(
    warehouse: Warehouse, products: DataFrame, percent: int = 20
) -> DataStreamWriter:
    """Append an alert whenever a product's price changes by ``percent`` or more from its last valid price.

    Exports must arrive as complete drops in date order. The alerts and the latest prices are
    published atomically, so a restart neither duplicates nor misses an alert.
    """

    def process_batch(current_warehouse: Warehouse, batch_df: DataFrame) -> None:
        prices = max_row_per_key(
            batch_df, ["product_id", "drop_date"], ["created_at", "price"]
        ).drop("created_at")
        product_window = "OVER (PARTITION BY product_id ORDER BY drop_date)"
        price_history = prices.unionByName(
            current_warehouse.read(LAST_PRICES)
        ).selectExpr(
            "*",
            f"lag(drop_date) {product_window} AS previous_drop",
            f"lag(price) {product_window} AS old_price",
            f"lead(drop_date) {product_window} IS NULL AS is_last",
        )
        with cached(price_history):
            alerts = price_history.filter(
                f"abs(price - old_price) * 100 >= old_price * {percent}"
            ).selectExpr(
                "*",
                "price AS new_price",
                "if(price > old_price, 'up', 'down') AS direction",
            )
            current_warehouse.publish(
                append(PRICE_ALERTS, alerts),
                replace(LAST_PRICES, price_history.filter("is_last")),
            )

    typed_prices = cast_products(products).select(
        "product_id",
        "drop_date",
        "created_at",
        round_to_decimal("price", PRICE_TYPE).alias("price"),
    )
    return create_warehouse_writer(
        typed_prices.filter("price > 0"), warehouse, "price-alerts", process_batch
    )
