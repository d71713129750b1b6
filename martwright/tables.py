"""Registry of every table that a job can publish, keyed by name. Each is declared alongside the job that writes it."""

from martwright.history.changes import PRODUCT_HISTORY
from martwright.plans.catch_up import PARKED_ORDERS, RELEASED_ORDERS
from martwright.plans.shops import REJECTED_SHOP_ORDERS, SHOP_FACTS, SHOP_WATERMARKS
from martwright.plans.totals import CATEGORY_TOTALS
from martwright.repairs.dimensions import FLAG_REPAIRS, UNKEYED_PRODUCTS
from martwright.reports.revenue import SALES_MART
from martwright.schema import CORE_TABLES, SIDE_OUTPUTS
from martwright.sketches.buyers import BUYER_SKETCHES
from martwright.sketches.membership import LOADED_ID_FILTER
from martwright.sources.lines import QUARANTINED_LINES
from martwright.streaming.alerts import LAST_PRICES, PRICE_ALERTS
from martwright.streaming.daily import (
    DAILY_SUMMARY,
    DAY_TOTALS,
    LATE_ORDERS,
    ORDER_VERSIONS,
)
from martwright.streaming.dedup import DISTINCT_ORDERS
from martwright.streaming.sessions import SESSIONS
from martwright.streaming.signups import SIGNUP_ORDERS

TABLES = {
    table.name: table
    for tables in (
        CORE_TABLES,
        SIDE_OUTPUTS,
        (PARKED_ORDERS, RELEASED_ORDERS, FLAG_REPAIRS, UNKEYED_PRODUCTS),
        (SHOP_FACTS, SHOP_WATERMARKS, REJECTED_SHOP_ORDERS, QUARANTINED_LINES),
        (
            SALES_MART,
            CATEGORY_TOTALS,
            PRODUCT_HISTORY,
            BUYER_SKETCHES,
            LOADED_ID_FILTER,
        ),
        (DISTINCT_ORDERS, DAILY_SUMMARY, ORDER_VERSIONS, DAY_TOTALS, LATE_ORDERS),
        (SESSIONS, PRICE_ALERTS, LAST_PRICES, SIGNUP_ORDERS),
    )
    for table in tables
}
