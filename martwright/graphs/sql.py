"""Brute-force DuckDB queries for the account and basket analyses."""

from __future__ import annotations

from martwright.functions.sql import normalize_text
from martwright.operators.sql import TIMED_ORDERS, TYPED_USERS, order_desc_sql

_ITEMS = f"""{TIMED_ORDERS},
items AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, ordered_at) AS checkout, product_id FROM timed_orders
    WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL AND product_id IS NOT NULL),
pairs AS MATERIALIZED (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
    FROM items a JOIN items b ON a.checkout = b.checkout AND a.product_id != b.product_id GROUP BY ALL)"""

AFFINITY_PAIRS = f"""
WITH {_ITEMS},
counts AS (SELECT product_id, count(*) AS checkouts FROM items GROUP BY ALL)
SELECT pairs.*, a.checkouts AS checkouts_a, b.checkouts AS checkouts_b,
       together * (SELECT count(DISTINCT checkout) FROM items) / (a.checkouts * b.checkouts) AS lift
FROM pairs JOIN counts a ON product_a = a.product_id JOIN counts b ON product_b = b.product_id
WHERE product_a < product_b AND together >= 3"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_ITEMS},
sets(products, found_in) AS (
    SELECT [product_id], list(checkout) FROM items GROUP BY product_id HAVING count(*) >= 5
    UNION ALL
    SELECT list_append(products, product_id), list(checkout)
    FROM (SELECT products, unnest(found_in) AS checkout FROM sets) JOIN items USING (checkout)
    WHERE product_id > products[-1] GROUP BY products, product_id HAVING count(*) >= 5)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size, len(found_in) AS checkouts,
       NOT EXISTS (FROM sets larger WHERE len(larger.products) = len(s.products) + 1
                                      AND list_has_all(larger.products, s.products)) AS is_maximal
FROM sets s WHERE len(products) > 1"""

PRODUCT_PAGERANK = f"""
WITH RECURSIVE {_ITEMS},
shares AS MATERIALIZED (SELECT *, together / sum(together) OVER (PARTITION BY product_a) AS share FROM pairs),
nodes AS MATERIALIZED (
    SELECT product_a AS product_id, count(*) AS neighbours, count(*) OVER () AS n FROM pairs GROUP BY product_a),
scores(step, product_id, n, score) AS (
    SELECT 0, product_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, product_b, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN shares ON product_id = product_a WHERE step < 20 GROUP BY step, product_b, n)
SELECT product_id, neighbours, score FROM scores JOIN nodes USING (product_id) WHERE step = 20"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE details AS (
    SELECT DISTINCT id, {", ".join(f"{normalize_text(name)} AS {name}" for name in ("email", "name", "address", "zip"))}
    FROM user_drops WHERE id IS NOT NULL),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM details a JOIN details b USING (email)
    UNION SELECT a.id, b.id FROM details a JOIN details b USING (name, address, zip)),
reach(user_id, reached) AS (
    SELECT DISTINCT id, id FROM details UNION SELECT user_id, other FROM reach JOIN links ON reached = id)
SELECT user_id, min(reached) AS master_id, count(*) AS group_size FROM reach GROUP BY user_id"""

_LATEST_ATTRIBUTE_JOINS = "".join(
    f"""
LEFT JOIN (SELECT master_id, {", ".join(columns)} FROM members WHERE {columns[0]} IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY master_id ORDER BY {order_desc_sql("drop_date", *columns)}) = 1)
    USING (master_id)"""
    for columns in (
        ["name"],
        ["email"],
        ["address", "city", "state", "zip"],
        ["birth_date"],
    )
)

GOLDEN_RECORDS = f"""
WITH {TYPED_USERS}, members AS MATERIALIZED (FROM typed_users JOIN ({LINKED_ACCOUNTS}) USING (user_id))
FROM (SELECT master_id, max(group_size) AS accounts, min(created_at) AS first_signup FROM members GROUP BY ALL)
{_LATEST_ATTRIBUTE_JOINS}"""

# DuckDB computes edit distance on bytes, so first remap each pair of names to single-byte characters.
_REMAP_CHARS = "array_to_string(list_transform(split({}, ''), lambda letter: chr(list_position(letters, letter))), '')"

FUZZY_ACCOUNT_MATCHES = f"""
WITH people AS (
    SELECT user_id, birth_date, nullif(trim(zip, ' ')[:5], '') AS area, {normalize_text("name")} AS name FROM stored_users),
candidates AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, a.name AS name_a, b.name AS name_b,
           list_sort(list_distinct(split(a.name || b.name, ''))) AS letters
    FROM people a JOIN people b USING (birth_date, area) WHERE a.user_id < b.user_id AND a.name || b.name IS NOT NULL)
SELECT user_a, user_b, min(levenshtein({_REMAP_CHARS.format("name_a")}, {_REMAP_CHARS.format("name_b")}))::INT AS name_distance
FROM candidates GROUP BY ALL HAVING name_distance <= 2"""
