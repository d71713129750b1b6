"""DuckDB reference queries for the CSV scans and data quality checks."""

from __future__ import annotations

from martwright.functions.sql import (
    ascii_lower,
    parse_csv_fields,
    parse_iso_date,
    parse_iso_timestamp,
    product_key,
    parse_integer,
    parse_number,
    round_to_decimal,
)
from martwright.operators.sql import DATED_FACTS, STORED_CTES, TIMED_ORDERS
from martwright.schema import FEEDS
from martwright.sources.archive import DROP_TABLES

_LINES = f"""
headers AS (
    SELECT path, line AS header, {parse_csv_fields("line")} AS spelt_names, {parse_csv_fields(ascii_lower("line"))} AS names
    FROM csv_lines WHERE line_no = 1),
data_lines AS (
    SELECT *, {parse_csv_fields("line")} AS fields FROM csv_lines LEFT JOIN headers USING (path)
    WHERE line_no != 1 AND line != '' AND line IS DISTINCT FROM header),
sound_lines AS (FROM data_lines WHERE len(fields) = len(names))"""

_VALIDATED_ORDERS = f"""{STORED_CTES},
judged_orders AS (
    SELECT *, CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN user_id IS NULL THEN 'null_user'
        WHEN NOT EXISTS (FROM user_keys k WHERE k.user_id = o.user_id)
         AND NOT EXISTS (FROM user_drops d WHERE d.id = o.user_id AND d.drop_date <= o.drop_date) THEN 'unknown_user'
        WHEN product_id IS NULL THEN 'null_product'
        WHEN NOT EXISTS (FROM product_keys k WHERE k.product_id = o.product_id)
         AND NOT EXISTS (FROM product_drops d WHERE d.id = o.product_id AND d.drop_date <= o.drop_date)
            THEN 'unknown_product' END AS reason
    FROM order_drops o)"""

_RECORDS = {feed.name: f"""
    SELECT path, {", ".join(f"nullif(fields[list_position(names, '{name}')], '') AS {name}" for name in feed.columns)}
    FROM sound_lines WHERE ends_with(path, '/{feed.file_name}')""" for feed in FEEDS}

SCANNED_ORDERS = f"""
WITH {_LINES}
SELECT path, {parse_integer("id")} AS order_id, {parse_iso_timestamp("created_at")} AS created_at,
       {parse_integer("user_id")} AS user_id, {parse_integer("product_id")} AS product_id,
       {parse_number("discount", "DECIMAL(4, 2)")} AS discount, {parse_integer("quantity", "INT")} AS quantity
FROM ({_RECORDS["orders"]})"""

SCANNED_USERS = f"""
WITH {_LINES}
SELECT path, md5(({parse_integer("id")})::TEXT) AS user_sk, {parse_integer("id")} AS user_id, name, email, address,
       city, state, zip, {parse_iso_date("birth_date")} AS birth_date, {parse_iso_timestamp("created_at")} AS created_at
FROM ({_RECORDS["users"]})"""

SCANNED_PRODUCTS = f"""
WITH {_LINES}
SELECT path, {product_key("product_id")} AS product_sk, * EXCLUDE (path)
FROM (SELECT path, {parse_integer("id")} AS product_id, {parse_iso_timestamp("created_at")} AS created_at, category,
             {parse_number("price")} AS price, title, vendor
      FROM ({_RECORDS["products"]}))"""

UNUSABLE_LINES = f"""
WITH {_LINES}
SELECT path, line_no, CASE
    WHEN id_place IS NULL THEN 'bad_header'
    WHEN fields IS NULL THEN 'bad_quoting'
    WHEN len(fields) < len(names) THEN 'too_few_fields'
    WHEN len(fields) > len(names) THEN 'too_many_fields'
    WHEN trim(fields[id_place], ' ') = '' THEN 'missing_id'
    WHEN {parse_integer("fields[id_place]")} IS NULL THEN 'bad_id' END AS reason, line
FROM (SELECT *, list_position(names, 'id') AS id_place FROM data_lines)
WHERE reason IS NOT NULL"""

COLUMN_TYPES = rf"""
WITH {_LINES},
header_fields AS (
    SELECT path, unnest(spelt_names) AS column_name, generate_subscripts(spelt_names, 1)::INT AS place FROM headers),
cells AS (
    SELECT path, place, trim(field, ' ') AS cell
    FROM (SELECT path, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM sound_lines)
    WHERE cell != '')
SELECT path, place AS "position", column_name, CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count({parse_integer("cell", "INT")}) THEN 'int'
           WHEN count({parse_integer("cell")}) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?\d+(\.\d+)?')) THEN 'double'
           WHEN count({parse_iso_date("cell")}) THEN 'date'
           WHEN count({parse_iso_timestamp("cell")}) THEN 'timestamp'
           ELSE 'string' END AS inferred_type,
       count(cell) AS value_count,
       inferred_type IN ('int', 'bigint', 'double') AND bool_or(regexp_matches(cell, '^0\d')) AS loses_zeros
FROM header_fields LEFT JOIN cells USING (path, place) GROUP BY path, place, column_name"""

HEADER_DRIFT = f"""
WITH {_LINES},
feeds(feed, expected) AS (VALUES {", ".join(f"('{feed.name}', {list(feed.columns)})" for feed in FEEDS)}),
files AS (
    SELECT path, feed, expected,
           coalesce(list_filter(names, lambda one, place: list_position(names, one) = place), []) AS found
    FROM (SELECT DISTINCT path FROM csv_lines) JOIN feeds ON ends_with(path, '/' || feed || '.csv')
    LEFT JOIN (FROM headers WHERE header != '') USING (path)),
compared AS (
    SELECT path, feed, list_filter(expected, lambda one: one NOT IN found) AS missing,
           list_filter(found, lambda one: one NOT IN expected) AS extra,
           list_filter(found, lambda one: one IN expected)
               != list_filter(expected, lambda one: one IN found) AS reordered
    FROM files)
SELECT path, feed, if(missing = [], NULL, array_to_string(missing, ',')) AS missing_columns,
       if(extra = [], NULL, array_to_string(extra, ',')) AS extra_columns, reordered
FROM compared WHERE missing != [] OR extra != [] OR reordered"""

FOLDER_INVENTORY = f"""
WITH files AS (
    SELECT array_to_string(parts[:-3], '/') AS base, parts[-1] AS file_name, line_count,
           if(length(parts[-2]) = 10, {parse_iso_date("parts[-2]")}, NULL) AS drop_date
    FROM (SELECT split(path, '/') AS parts, count(*) FILTER (line_no > 1 AND line != '') AS line_count
          FROM csv_lines GROUP BY path)
    WHERE len(parts) > 2),
folders AS (
    SELECT base, drop_date, max(line_count) FILTER (file_name = 'users.csv') AS user_lines,
           max(line_count) FILTER (file_name = 'products.csv') AS product_lines,
           max(line_count) FILTER (file_name = 'orders.csv') AS order_lines, count(*) = 3 AS complete
    FROM files WHERE base != '' AND drop_date IS NOT NULL AND file_name IN ('users.csv', 'products.csv', 'orders.csv')
    GROUP BY base, drop_date)
SELECT *,
       NOT EXISTS (FROM folders e WHERE e.base = f.base AND e.drop_date <= f.drop_date AND NOT e.complete) AS loadable
FROM folders f"""

REJECTED_ORDERS = f"""
WITH {_VALIDATED_ORDERS}
SELECT id AS order_id, drop_date, user_id, product_id, reason FROM judged_orders WHERE reason IS NOT NULL"""

CONTROL_TOTALS = f"""
WITH {_VALIDATED_ORDERS},
fates AS (
    SELECT feed, drop_date, CASE WHEN id IS NULL THEN 'null_id'
        WHEN row_number() OVER (PARTITION BY feed, drop_date, id) > 1 THEN 'superseded' ELSE 'loaded' END AS fate
    FROM (SELECT 'users' AS feed, drop_date, id FROM user_drops
          UNION ALL SELECT 'products', drop_date, id FROM product_drops)
    UNION ALL
    SELECT 'orders', drop_date,
           CASE WHEN id IS NULL THEN 'null_id' WHEN reason IS NULL THEN 'loaded' ELSE 'unmatched' END
    FROM judged_orders)
SELECT feed, drop_date, count(*) AS rows_read, count(*) FILTER (fate = 'null_id') AS null_ids,
       count(*) FILTER (fate = 'superseded') AS superseded, count(*) FILTER (fate = 'unmatched') AS unmatched,
       count(*) FILTER (fate = 'loaded') AS loaded
FROM fates GROUP BY ALL"""

COLUMN_PROFILE = "\nUNION ALL".join(
    f"""
SELECT '{feed.name}' AS feed, drop_date, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
       if({dtype == "string"}, count(*) FILTER ({name}::TEXT = ''), NULL) AS empty_count,
       if({dtype == "string"}, max(length({name}::TEXT)), NULL)::INT AS max_length
FROM {DROP_TABLES[feed]} GROUP BY drop_date"""
    for feed in FEEDS
    for name, dtype in feed.columns.items()
)

REPEATED_IDS = "\nUNION ALL".join(
    f"""
SELECT '{feed.name}' AS feed, drop_date, id, count(*) AS row_count,
       count(DISTINCT row({", ".join(feed.columns)})) AS variants,
       nullif(concat_ws(',',
           {", ".join(f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in sorted(feed.columns))}), '')
           AS differing_columns
FROM {DROP_TABLES[feed]} WHERE id IS NOT NULL GROUP BY drop_date, id HAVING count(*) > 1"""
    for feed in FEEDS
)

CAST_LOSSES = "\nUNION ALL".join(
    f"""
SELECT '{feed}s' AS feed, drop_date, '{name}' AS column_name, count(*) FILTER (raw != '') AS delivered,
       count(*) FILTER (raw != '' AND typed IS NULL) AS nulled,
       count(*) FILTER (try_cast(typed AS DOUBLE) != try_cast(raw AS DOUBLE)) AS rounded
FROM (SELECT drop_date, {name}::TEXT AS raw, ({cast_sql})::TEXT AS typed FROM {feed}_drops) GROUP BY drop_date"""
    for feed, name, cast_sql in (
        ("user", "created_at", parse_iso_timestamp("created_at")),
        ("user", "birth_date", parse_iso_date("birth_date")),
        ("product", "created_at", parse_iso_timestamp("created_at")),
        ("product", "price", round_to_decimal("price", "DECIMAL(10, 0)")),
        ("order", "created_at", parse_iso_timestamp("created_at")),
        ("order", "discount", round_to_decimal("discount", "DECIMAL(4, 2)")),
    )
)

LATENESS = f"""
WITH {TIMED_ORDERS}
SELECT drop_date, date_trunc('month', order_day)::DATE AS order_month, count(*) AS order_rows,
       count(DISTINCT order_day) AS days_touched, count(*) FILTER (order_day < drop_date) AS late_rows,
       (max(drop_date - order_day) FILTER (order_day < drop_date))::INT AS max_days_late
FROM timed_orders GROUP BY ALL"""

INTEGRITY_VIOLATIONS = f"""
WITH {DATED_FACTS},
flags AS (
    SELECT count(*) FILTER (is_current = 1) AS current_rows FROM stored_products
    WHERE product_id IS NOT NULL GROUP BY product_id),
checks(check_name, violations) AS (
    SELECT 'user_null_key', count(*) FROM stored_users WHERE user_sk IS NULL
    UNION ALL SELECT 'product_null_key', count(*) FROM stored_products WHERE product_sk IS NULL
    UNION ALL SELECT 'fact_null_key', count(*) FROM stored_orders WHERE order_sk IS NULL
    UNION ALL SELECT 'user_repeated_key', count(*)
        FROM (SELECT 1 FROM stored_users GROUP BY user_sk HAVING count(user_sk) > 1)
    UNION ALL SELECT 'product_repeated_key', count(*)
        FROM (SELECT 1 FROM stored_products GROUP BY product_sk HAVING count(product_sk) > 1)
    UNION ALL SELECT 'fact_repeated_key', count(*)
        FROM (SELECT 1 FROM stored_orders GROUP BY order_sk HAVING count(order_sk) > 1)
    UNION ALL SELECT 'product_no_current', count(*) FROM flags WHERE current_rows = 0
    UNION ALL SELECT 'product_many_current', count(*) FROM flags WHERE current_rows > 1
    UNION ALL SELECT 'fact_orphan_user', count(*) FROM stored_orders ANTI JOIN stored_users USING (user_sk)
    UNION ALL SELECT 'fact_orphan_product', count(*) FROM stored_orders ANTI JOIN stored_products USING (product_sk)
    UNION ALL SELECT 'fact_bad_date', count(*) FROM all_facts WHERE order_date IS NULL)
SELECT *, violations = 0 AS passed FROM checks"""

_MEASURES = "\nUNION ALL ".join(
    f"SELECT '{feed.name}' AS feed, drop_date, '{measure}' AS measure, {value} AS value "
    f"FROM every_drop LEFT JOIN {DROP_TABLES[feed]} d USING (drop_date) GROUP BY drop_date"
    for feed in FEEDS
    for measure, value in [
        ("rows", "count(d.drop_date)::DOUBLE"),
        *(
            (name, f"count(nullif({name}::TEXT, '')) / count(*)")
            for name in feed.columns
        ),
    ]
)

DROP_HEALTH = f"""
WITH every_drop AS ({" UNION ".join(f"SELECT drop_date FROM {table}" for table in DROP_TABLES.values())})
SELECT *, lag(value) OVER (PARTITION BY feed, measure ORDER BY drop_date) AS previous_value,
       previous_value IS NULL OR value * 100 >= previous_value * 70 AS passed
FROM ({_MEASURES})"""


def _cast_to_declared_type(name: str, dtype: str) -> str:
    return (
        name
        if dtype == "string"
        else (
            parse_number(name)
            if dtype == "double"
            else parse_integer(name, dtype.upper())
        )
    )


# CTEs that replace the three drop tables with rows parsed from the shops' well-formed CSV lines.
SHOP_DROPS = f"{_LINES}, folders AS ({FOLDER_INVENTORY})," + ",".join(
    f"""
{DROP_TABLES[feed]} AS (
    SELECT base, drop_date, {", ".join(f"{_cast_to_declared_type(name, dtype)} AS {name}" for name, dtype in feed.columns.items())}
    FROM ({_RECORDS[feed.name]}) JOIN folders ON path = base || '/' || drop_date || '/{feed.file_name}')"""
    for feed in FEEDS
)
