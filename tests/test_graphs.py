"""Tests that force the large-group code paths on small datasets and compare them with brute-force results.

All names and addresses are synthetic test data.
"""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from martwright.graphs import bulk, sql
from martwright.graphs.accounts import link_accounts, fuzzy_match_accounts
from martwright.graphs.baskets import build_baskets
from martwright.graphs.bundles import find_affinity_pairs, find_frequent_itemsets
from martwright.graphs.centrality import compute_product_pagerank
from martwright.operators.similarity import find_similar_pairs
from martwright.schema import DIM_USERS, ORDERS, USERS
from martwright.scratch import materialize
from martwright.sources.archive import Archive
from tests.archives import create_arrow_table, write_archive
from tests.comparing import assert_matches_sql, collect_multiset
from tests.shop import JAN, make_order


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for target_char, diagonal, above in zip(target, prev_row, prev_row[1:]):
            row.append(
                min(diagonal + (source_char != target_char), above + 1, row[-1] + 1)
            )
    return row[-1]


def generate_misspellings(rng, text, count):
    for _ in range(count):
        chars = list(text)
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(2)] = rng.choice(
                ["", "a", "b", "é", "\U0001f600"]
            )
        yield "".join(chars)


@pytest.fixture(scope="module")
def checkouts(tmp_path_factory):
    """Write checkouts of varying sizes over 40 products, one with most products and one with only duplicate rows."""
    rng = random.Random(11)
    baskets = [
        rng.choices(range(40), range(40, 0, -1), k=rng.choice([1, 2, 3, 4, 9, 14]))
        for _ in range(110)
    ]
    baskets += [range(5, 60), [77] * 9, *[[80, 81, 82, 80, 81]] * 5]
    orders = [
        make_order(None, user, product, drop_date=JAN)
        for user, basket in enumerate(baskets)
        for product in basket
    ]
    return write_archive(tmp_path_factory.mktemp("checkouts"), order_drops=orders)


@pytest.fixture(scope="module")
def often_bulk(spark, checkouts):
    """Build baskets, treating every checkout with more than four rows as bulk."""
    baskets = build_baskets(Archive(spark, checkouts).drops(ORDERS), largest_ordinary=4)
    assert baskets.bulk and not baskets.ordinary_pairs().isEmpty()
    return baskets


def test_affinity_pairs_match_sql_with_bulk_checkouts(often_bulk, checkouts):
    assert_matches_sql(find_affinity_pairs(often_bulk), checkouts, sql.AFFINITY_PAIRS)


def test_frequent_itemsets_match_sql_with_bulk_checkouts(often_bulk, checkouts):
    assert_matches_sql(
        find_frequent_itemsets(often_bulk), checkouts, sql.FREQUENT_ITEMSETS
    )


def test_pagerank_matches_sql_with_bulk_checkouts_and_sharded_edges(
    often_bulk, checkouts
):
    assert_matches_sql(
        compute_product_pagerank(often_bulk, edges_per_shard=3),
        checkouts,
        sql.PRODUCT_PAGERANK,
    )


def test_huge_checkout_among_bulk_checkouts_avoids_pair_explosion(spark, rows_of):
    """The 150,000 products form 30,000 groups by checkout membership, which would expand to 900 million pairs."""
    user_id_expr = "explode(array(0, 10 + id div 5)) AS user_id"
    large_df = spark.range(150_000).selectExpr(
        "id AS product_id", user_id_expr, "'2024-01-05' AS created_at"
    )
    small_df = rows_of(
        ORDERS,
        *(make_order(None, user, product) for user in (1, 2) for product in (7, 8, 99)),
    )
    pairs_df = build_baskets(
        large_df.unionByName(small_df.select(*large_df.columns)), largest_ordinary=4
    ).frequent_pairs(3)
    assert collect_multiset(pairs_df) == Counter([(7, 8, 4), (7, 99, 3), (8, 99, 3)])


@pytest.mark.parametrize(("minimum", "few_checkouts"), [(1, 64), (2, 3), (4, 8)])
def test_pair_counts_match_brute_force_for_frequent_and_rare_product_groups(
    often_bulk, minimum, few_checkouts
):
    baskets = (
        often_bulk.bulk.items.groupBy("checkout")
        .agg(F.sort_array(F.collect_list("product_id")))
        .collect()
    )
    pair_counts = Counter(
        pair for _, products in baskets for pair in combinations(products, 2)
    )
    actual_df = replace(often_bulk.bulk, few_checkouts=few_checkouts).pairs_sharing(
        minimum
    )
    assert collect_multiset(actual_df) == Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= minimum
    )


def test_overlapping_bulk_checkouts_materialize_at_most_input_row_count(
    spark, monkeypatch
):
    """Checkouts are a grid's rows, columns and diagonals, so each product co-occurs once with 180 others."""
    user_id_expr = "explode(array(id div 61, 100 + id % 61, 200 + (id div 61 + id) % 61)) AS user_id"
    baskets = build_baskets(
        spark.range(61 * 61).selectExpr(
            "id AS product_id", user_id_expr, "'2024-01-05' AS created_at"
        ),
        4,
    )
    materialized = []
    monkeypatch.setattr(
        bulk,
        "materialize",
        lambda *args: materialized.append(materialize(*args)) or materialized[-1],
    )
    assert baskets.frequent_pairs(2).isEmpty()
    assert collect_multiset(baskets.bulk.reach().select("reach")) == {(180,): 61 * 61}
    assert sum(df.count() for df in materialized) <= 3 * 61 * 61


def test_link_accounts_handles_long_chains_and_widely_shared_emails(rows_of):
    chain = random.Random(5).sample(range(1, 301), 300)
    chained_users = [
        {"id": user, "email": f"{i + offset}@shop.test"}
        for i, user in enumerate(chain)
        for offset in (0, 1)
    ]
    shared_email_users = [
        {"id": user, "email": "none@shop.test"} for user in range(1000, 21_000)
    ]
    groups_df = link_accounts(
        rows_of(USERS, *chained_users, *shared_email_users, {"id": 500})
    ).select("master_id", "group_size")
    assert collect_multiset(groups_df) == {
        (1, 300): 300,
        (1000, 20_000): 20_000,
        (500, 1): 1,
    }


def test_signatures_find_all_similar_pairs_in_large_block(spark):
    rng = random.Random(7)
    base_names = [
        "a",
        "abab",
        "ansa velt",
        "aaaaaaaaaaaaa",
        "orrin quell of the long valley road",
    ]
    texts = sorted(
        {
            text
            for base_name in base_names
            for text in generate_misspellings(rng, base_name, 60)
            if text
        }
    )
    df = spark.createDataFrame(
        create_arrow_table({"name": "string"}, [{"name": text} for text in texts])
    )
    actual = find_similar_pairs(
        df.selectExpr("1 AS block", "name"), ["block"], "name", small_block=1
    ).collect()
    expected = [
        (*pair, distance)
        for pair in combinations(texts, 2)
        if (distance := edit_distance(*pair)) <= 2
    ]
    assert (
        sorted((*sorted([row.text_a, row.text_b]), row.distance) for row in actual)
        == expected
    )


def test_fuzzy_account_pairs_match_sql_with_large_blocks(spark, awkward_archive):
    users_df = Archive(spark, awkward_archive).stored(DIM_USERS)
    assert_matches_sql(
        fuzzy_match_accounts(users_df, small_block=1),
        awkward_archive,
        sql.FUZZY_ACCOUNT_MATCHES,
    )
