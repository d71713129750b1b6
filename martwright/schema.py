"""Schemas for a shop's source feeds and the warehouse tables they are loaded into."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Stored numeric types: prices in whole units, discounts below 100 with cent precision, and sums of either.
PRICE_TYPE = "decimal(10,0)"
DISCOUNT_TYPE = "decimal(4,2)"
MONEY_TYPE = "decimal(38,2)"


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in columns.items()
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """The schema of one CSV file in a drop, with columns in their expected order.

    Timestamps and dates are declared as strings because they arrive in several formats, which
    ``martwright.functions.times`` parses more strictly than the CSV reader would.
    """

    name: str
    columns: dict[str, str]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and file layout of a warehouse table.

    ``partition_by`` names an int column. With ``few_partitions`` (e.g. years), each task writes its own file to
    each partition. Otherwise rows are repartitioned first, which costs a shuffle but produces far fewer files.

    ``origin`` defines additional lineage columns. They are written whenever present, but are only read through
    ``with_origin``, which any job that rewrites the table's rows must use.
    """

    name: str
    columns: dict[str, str]
    partition_by: str | None = None
    few_partitions: bool = False
    bucket_by: str | None = None
    buckets: int = 20
    origin: dict[str, str] = field(default_factory=dict)

    @property
    def with_origin(self) -> Table:
        """A copy of the table that includes its lineage columns, which are null for rows written without them."""
        return replace(self, columns=self.columns | self.origin, origin={})


USERS = Feed(
    "users",
    {
        "id": "bigint",
        "name": "string",
        "email": "string",
        "address": "string",
        "city": "string",
        "state": "string",
        "zip": "string",
        "birth_date": "string",
        "created_at": "string",
    },
)
PRODUCTS = Feed(
    "products",
    {
        "id": "bigint",
        "created_at": "string",
        "category": "string",
        "price": "double",
        "title": "string",
        "vendor": "string",
    },
)
ORDERS = Feed(
    "orders",
    {
        "id": "bigint",
        "created_at": "string",
        "user_id": "bigint",
        "product_id": "bigint",
        "discount": "double",
        "quantity": "int",
    },
)
FEEDS = (USERS, PRODUCTS, ORDERS)

DIM_USERS = Table(
    "dim_users",
    {
        "user_sk": "string",
        "user_id": "bigint",
        "name": "string",
        "email": "string",
        "address": "string",
        "city": "string",
        "state": "string",
        "zip": "string",
        "birth_date": "date",
        "created_at": "timestamp",
    },
    bucket_by="user_sk",
    origin={"drop_date": "date"},
)
DIM_PRODUCTS = Table(
    "dim_products",
    {
        "product_sk": "string",
        "product_id": "bigint",
        "price": PRICE_TYPE,
        "title": "string",
        "category": "string",
        "vendor": "string",
        "created_at": "timestamp",
        "is_current": "int",
    },
    bucket_by="product_sk",
)
FACT_ORDERS = Table(
    "fact_orders",
    {
        "order_sk": "string",
        "date_sk": "int",
        "user_sk": "string",
        "product_sk": "string",
        "order_id": "bigint",
        "discount": DISCOUNT_TYPE,
        "quantity": "int",
    },
    partition_by="date_sk",
    origin={"drop_date": "date", "source": "string"},
)
CALENDAR = Table(
    "cdim_calendar",
    {
        "date_sk": "int",
        "date_": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "day_of_week": "int",
        "day_name_of_week": "string",
        "day": "int",
    },
    partition_by="year",
)
LOAD_WATERMARKS = Table("etl_metadata", {"etl_name": "string", "loaded_until": "date"})
CORE_TABLES = (DIM_USERS, DIM_PRODUCTS, FACT_ORDERS, CALENDAR, LOAD_WATERMARKS)

# Ingestion metadata added to each source row: the drop folder's date, and the raw line if it failed to parse.
DELIVERY_COLUMNS = {"drop_date": "date", "unparsed_line": "string"}

QUARANTINED_USERS = Table("quarantined_users", USERS.columns | DELIVERY_COLUMNS)
QUARANTINED_PRODUCTS = Table(
    "quarantined_products", PRODUCTS.columns | DELIVERY_COLUMNS
)
REJECTED_ORDERS = Table(
    "rejected_orders",
    ORDERS.columns | DELIVERY_COLUMNS | {"reason": "string"},
    origin={"source": "string"},
)
SIDE_OUTPUTS = (QUARANTINED_USERS, QUARANTINED_PRODUCTS, REJECTED_ORDERS)
