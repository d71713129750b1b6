"""Entity resolution: identify accounts that belong to the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import normalize_text
from martwright.operators.components import connected_components
from martwright.operators.joins import join_dimension
from martwright.operators.similarity import SMALL_BLOCK_SIZE, find_similar_pairs
from martwright.scratch import materialize


def link_accounts(users: DataFrame) -> DataFrame:
    """Return each source account with the ``master_id`` and ``group_size`` of its connected component.

    Accounts are linked by a shared email, or a shared name, address and zip. Each account is linked to
    the lowest id with the same match key, so even a very common key produces only one edge per account.
    """
    accounts = users.filter("id IS NOT NULL")
    match_keys = materialize(_get_match_keys(accounts), "identities")
    id_ranges = match_keys.groupBy("identity").agg(
        F.expr("min(a) AS b"), F.expr("max(a) AS last")
    )
    edges = (
        join_dimension(match_keys, id_ranges.filter("b < last"), "identity", "inner")
        .filter("a != b")
        .select("a", "b")
    )
    members = materialize(connected_components(edges.distinct()), "linked-accounts")
    groups = members.groupBy("component").agg(
        F.expr("min(node) AS master_id"), F.expr("count(*) AS group_size")
    )
    grouped = (
        accounts.selectExpr("id AS node")
        .distinct()
        .join(join_dimension(members, groups, "component"), "node", "left")
    )
    return grouped.selectExpr(
        "node AS user_id",
        "coalesce(master_id, node) AS master_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _get_match_keys(accounts: DataFrame) -> DataFrame:
    """Return every historical match key (``identity``) for each account ``a``.

    Most rows repeat across exports, so they are deduplicated first.
    """
    columns = ("email", "name", "address", "zip")
    normalized = (
        accounts.select("id", *columns)
        .distinct()
        .withColumns({name: normalize_text(name) for name in columns})
    )
    email_key = "if(email IS NULL, NULL, array(email))"
    postal_key = "if(name IS NULL OR address IS NULL OR zip IS NULL, NULL, array(name, address, zip))"
    return normalized.selectExpr(
        "id AS a", f"explode(array({email_key}, {postal_key})) AS identity"
    ).dropna()


def fuzzy_match_accounts(
    users: DataFrame, small_block: int = SMALL_BLOCK_SIZE
) -> DataFrame:
    """Return pairs of stored accounts whose names are within edit distance 2, blocking on birth date and zip prefix.

    Distinct names are matched first and then joined back to accounts, so only matching account pairs are generated.
    """
    blocking_keys = ["birth_date", "area"]
    accounts = users.select(
        "user_id",
        "birth_date",
        F.expr("nullif(left(trim(zip), 5), '') AS area"),
        normalize_text("name").alias("name"),
    )
    accounts = materialize(accounts.distinct(), "people").dropna()
    duplicate_names = (
        accounts.groupBy(*blocking_keys, "name").count().filter("count > 1")
    )
    pairs = find_similar_pairs(
        accounts, blocking_keys, "name", small_block
    ).unionByName(
        duplicate_names.selectExpr(
            *blocking_keys, "name AS text_a", "name AS text_b", "0 AS distance"
        )
    )
    pairs = materialize(pairs, "similar-names")
    for side in ("a", "b"):
        account_lookup = accounts.selectExpr(
            *blocking_keys, f"name AS text_{side}", f"user_id AS {side}"
        )
        pairs = join_dimension(
            pairs, account_lookup, [*blocking_keys, f"text_{side}"], "inner"
        )
    grouped_pairs = pairs.filter("a != b").groupBy(
        F.expr("least(a, b) AS user_a"), F.expr("greatest(a, b) AS user_b")
    )
    return grouped_pairs.agg(F.expr("min(distance) AS name_distance"))
