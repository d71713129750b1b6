"""Three drops of a tiny shop, and helpers to deliver them. The people in them are made up for the tests."""

from __future__ import annotations

import csv
from collections import Counter
from datetime import date
from pathlib import Path

from martwright.schema import CORE_TABLES, FEEDS, SIDE_OUTPUTS
from martwright.sinks.warehouse import Warehouse
from tests.comparing import collect_multiset

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))


def make_order(
    order_id: int | None,
    user_id: int | None,
    product_id: int | None,
    at: str = "2024-01-05",
    **overrides: object,
) -> dict:
    """Build an orders feed row with a default quantity of 1."""
    return {
        "id": order_id,
        "user_id": user_id,
        "product_id": product_id,
        "created_at": at,
        "quantity": 1,
        **overrides,
    }


def make_fact(order_number: int | None, day: int | None, **overrides: object) -> dict:
    """Build a fact table row with a default quantity of 1."""
    return {
        "order_id": order_number,
        "date_sk": day,
        "user_sk": "u",
        "product_sk": "p",
        "quantity": 1,
        **overrides,
    }


# User 3 is a late-arriving dimension member, exported one drop after their first order. Order 105 arrives late,
# product 9 is missing from every products feed, and product 1's price changes and then reverts.
SHOP_DROPS = {
    JAN: {
        "users": [
            {"id": 1, "name": "Ansa Velt", "zip": "02134"},
            {"id": 2, "name": "Bo"},
            {"name": "No Id"},
        ],
        "products": [
            {"id": 1, "price": 10.0, "title": "Lamp"},
            {"id": 2, "price": 20.5},
            {"price": 1.0},
        ],
        "orders": [
            make_order(101, 1, 1),
            make_order(102, 2, 2, "2024-01-07"),
            make_order(103, 3, 1),
            make_order(None, 1, 1),
        ],
    },
    FEB: {
        "users": [{"id": 1, "name": "Ansa Quell"}, {"id": 3, "name": "Orrin"}],
        "products": [
            {"id": 1, "price": 12.0, "title": "Lamp"},
            {"id": 2, "price": 20.5},
        ],
        "orders": [
            make_order(104, 3, 1, "2024-02-02"),
            make_order(105, 2, 1),
            make_order(106, 1, 9, "2024-02-03"),
        ],
    },
    MAR: {
        "users": [{"id": 3, "name": "Orrin"}],
        "products": [{"id": 1, "price": 10.0, "title": "Lamp"}],
        "orders": [make_order(107, 1, 1, "2024-03-01")],
    },
}


def write_drop(base: Path | str, day: date, **rows: list[dict]) -> None:
    """Write the named feeds of one drop as CSV files."""
    drop_dir = Path(base, str(day))
    drop_dir.mkdir(parents=True, exist_ok=True)
    for feed in FEEDS:
        if feed.name in rows:
            with open(
                drop_dir / feed.file_name, "w", newline="", encoding="utf-8"
            ) as file:
                writer = csv.DictWriter(file, feed.columns)
                writer.writeheader()
                writer.writerows(rows[feed.name])


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, Counter]:
    """Return the published star schema, load watermark and side output rows at the warehouse's current version."""
    snapshot = warehouse.at(warehouse.version)
    return {
        table.name: collect_multiset(snapshot.read(table))
        for table in (*CORE_TABLES, *SIDE_OUTPUTS)
    }
