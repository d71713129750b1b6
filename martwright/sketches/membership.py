"""A Bloom filter of loaded order ids, stored as a table so that it need not fit on a single machine.

The filter is split into 256-bit blocks, one per row (Putze, Sanders and Singler, 2007). Each id sets
bits in only one block, so building is a bitwise aggregation and probing is an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.schema import FACT_ORDERS, Table
from martwright.sinks.changes import replace
from martwright.sinks.warehouse import Warehouse

_WORD_COLUMNS = [f"word_{i}" for i in range(4)]
LOADED_ID_FILTER = Table(
    "loaded_id_filter", {"block": "bigint"} | dict.fromkeys(_WORD_COLUMNS, "bigint")
)

# Allocating 16 bits per id and setting 8 gives a false positive rate of about 1 in 800.
IDS_PER_BLOCK = 16

_BLOCK_COUNT_KEY = f"{LOADED_ID_FILTER.name}:blocks"
_FILTER_VERSION_KEY = f"{LOADED_ID_FILTER.name}:version"


def _block_index_sql(num_blocks: int) -> str:
    return f"pmod(xxhash64(order_id), {num_blocks}L) AS block"


def _bit_mask_sql(word: str) -> str:
    """Build the SQL for the two bits that an id sets in one word of its block."""
    hash_sql = f"xxhash64('{word}', order_id)"
    return f"(shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63)))"


def refresh_bloom_filter(warehouse: Warehouse) -> None:
    """Rebuild and publish the order id filter, sized to the fact table, unless the stored one is up to date."""
    filter_version = warehouse.note(_FILTER_VERSION_KEY)
    if filter_version is not None and FACT_ORDERS.name not in warehouse.changed_tables(
        filter_version
    ):
        return
    order_ids_df = warehouse.read(FACT_ORDERS).select("order_id").dropna()
    num_blocks = order_ids_df.count() // IDS_PER_BLOCK + 1
    filter_df = order_ids_df.groupBy(F.expr(_block_index_sql(num_blocks))).agg(
        *(F.expr(f"bit_or({_bit_mask_sql(word)}) AS {word}") for word in _WORD_COLUMNS)
    )
    with warehouse.transaction(
        {_BLOCK_COUNT_KEY: num_blocks, _FILTER_VERSION_KEY: warehouse.version}
    ):
        warehouse.publish(replace(LOADED_ID_FILTER, filter_df))


def probe_bloom_filter(warehouse: Warehouse, orders_df: DataFrame) -> DataFrame:
    """Return each delivered order id with its ``deliveries`` count and ``maybe_loaded`` flag (no false negatives)."""
    num_blocks = warehouse.note(_BLOCK_COUNT_KEY)
    if num_blocks is None:
        raise ValueError("the loaded ids have not been summarized yet")
    delivery_counts_df = (
        orders_df.filter("id IS NOT NULL")
        .groupBy(F.expr("id AS order_id"))
        .agg(F.expr("count(*) AS deliveries"))
    )
    joined_df = delivery_counts_df.selectExpr("*", _block_index_sql(num_blocks)).join(
        warehouse.read(LOADED_ID_FILTER), "block", "left"
    )
    all_bits_set = " AND ".join(
        f"({_bit_mask_sql(word)} & ~{word}) = 0" for word in _WORD_COLUMNS
    )
    return joined_df.selectExpr(
        "order_id", "deliveries", f"coalesce({all_bits_set}, false) AS maybe_loaded"
    )
