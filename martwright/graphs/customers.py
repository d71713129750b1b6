"""Merge linked accounts into one golden record per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.graphs.accounts import link_accounts
from martwright.operators.dimensions import cast_users

# Columns in a group come from the same source row, in which the group's first column must be non-null.
ATTRIBUTE_GROUPS = (
    ("name",),
    ("email",),
    ("address", "city", "state", "zip"),
    ("birth_date",),
)


def build_golden_records(users: DataFrame) -> DataFrame:
    """Return the account count, first signup and latest attributes for each group from ``link_accounts``.

    Blank values never overwrite earlier ones, and ties within a drop resolve to the greatest value.
    Rows are pre-aggregated per account before the join to their group.
    """
    attribute_aggs = (
        F.expr(
            f"max(struct(drop_date, {', '.join(columns)})) FILTER (WHERE {columns[0]} IS NOT NULL) AS {columns[0]}"
        )
        for columns in ATTRIBUTE_GROUPS
    )
    accounts = (
        cast_users(users)
        .groupBy("user_id")
        .agg(F.expr("min(created_at) AS created_at"), *attribute_aggs)
    )
    customers = (
        accounts.join(link_accounts(users), "user_id")
        .groupBy("master_id")
        .agg(
            F.expr("count(*) AS accounts"),
            F.expr("min(created_at) AS first_signup"),
            *(
                F.max(first_column).alias(first_column)
                for first_column, *_ in ATTRIBUTE_GROUPS
            ),
        )
    )
    attribute_columns = (
        f"{columns[0]}.{name}" for columns in ATTRIBUTE_GROUPS for name in columns
    )
    return customers.select("master_id", "accounts", "first_signup", *attribute_columns)
