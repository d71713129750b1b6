"""Small archives that the tests build. All names, addresses and corrupted lines are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.schema import FEEDS, Feed
from martwright.sources.archive import DROP_TABLES, STORED_TABLES
from martwright.sources.lines import LINE_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,0)": pa.decimal128(10, 0),
    "decimal(4,2)": pa.decimal128(4, 2),
}
COLUMNS = (
    {name: feed.columns | {"drop_date": "date"} for feed, name in DROP_TABLES.items()}
    | {name: table.columns for table, name in STORED_TABLES.items()}
    | {"csv_lines": LINE_COLUMNS}
)

NAN, INFINITY = float("nan"), float("inf")
DROPS = [
    date(2023, 10, 1),
    date(2024, 1, 1),
    date(2024, 1, 15),
    date(2024, 3, 10),
    date(2024, 4, 1),
]

VALID_TIMESTAMPS = [
    "2023-12-31T23:59:59.999999Z",
    "2024-01-01",
    " 2024-01-01 00:00:00 ",
    "2024-01-01T05:30:00+05:30",
    "2024-01-01T00:30:00Z",
    "2024-01-01T01:00:00.000001Z",
    "2024-01-07T23:59:59.5",
    "2024-01-08T00:00:00Z",
    "2024-01-14T20:00:00-08:00",
    "2024-02-29T12:00:00+18:00",
    "2024-03-10T07:59:59Z",
    "2024-03-11T07:30:00Z",
    "1969-12-31T23:45:00.25Z",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "n/a",
    "2023-02-29",
    "2024-1-1",
    "2024-01-01Z",
    "2024-01-01T24:00:00Z",
    "2024-01-01T10:00Z",
    "2024-01-01T10:00:60",
    "2024-01-01T10:00:00.1234567Z",
    "2024-01-01T10:00:00+18:01",
    "2024-01-01\n",
    "\t2024-01-01",
    "0000-00-00 00:00:00",
]
TIMESTAMPS = VALID_TIMESTAMPS * 4 + INVALID_TIMESTAMPS
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    'say "hi", \\',
    '"',
    "a\nb",
    "c\r\n",
    "#:",
    "Ünï",
    "ünï",
    "￮",
    "\U0001f600",
    "x" * 5000,
]
NAMES = [
    "Ansa Velt",
    "ansa velt ",
    "Ansa Vet",
    "Anse Velts",
    "Änsa Velt",
    "Bo",
    "B",
    "Orrin Quell",
    "\U0001f600o",
]
BIRTH_DATES = [
    "2000-02-29",
    " 1990-01-01 ",
    "1900-01-01",
    "2001-02-29",
    "1990-01-01T00:00:00",
    "",
    None,
]
STATES = ["QX", "qx", "", None]
ZIPS = ["02134", "02134-1234", " 02134", "99999", "", None]
CATEGORIES = ["Tools, Hand", "Tools, Hand", "Décor", "décor", "", None]
VENDORS = ["Vexo  Works", " vexo works", "VÉXO Works", "a:b", " ", "", None]
PRICES = [
    73.0,
    73.0,
    18.125,
    18.5,
    87.6,
    58.4,
    0.0,
    -1.0,
    0.0005,
    0.0004,
    1e7,
    9999999999.5,
    2e23,
    NAN,
    INFINITY,
    None,
]
DISCOUNTS = [
    None,
    None,
    None,
    0.1,
    2.125,
    1.005,
    -1.005,
    99.994,
    99.995,
    100.0,
    0.0,
    NAN,
    -INFINITY,
]
QUANTITIES = [1] * 8 + [2, 2, 3, 40, 0, -2, None, 2**31 - 1]
DATE_KEYS = [
    20221231,
    20230101,
    20230228,
    20230301,
    20230302,
    20230901,
    20231201,
    20231231,
    20240229,
    20240301,
]
INVALID_DATE_KEYS = [
    None,
    20230229,
    20231301,
    20230100,
    2023011,
    -20230101,
    202301011,
    0,
]
OVERSIZED_NUMBER = "9" * 400
CSV_VALUES = {
    "bigint": [
        "1",
        "2",
        "3",
        "4",
        " +05 ",
        '"1"',
        "",
        " ",
        "1.0",
        "x",
        "9223372036854775808",
        "3000000000",
    ],
    "int": ["1", "2", "-3", "007", "", "2147483648", "two", "\t1"],
    "double": [
        "73",
        "73.0",
        "73.00",
        " 2.125",
        "99.995",
        "-1.005",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "",
        "10000000",
        OVERSIZED_NUMBER,
    ],
    "string": [
        '"a, ""b"""',
        '""',
        "",
        "back\\slash",
        " pad ",
        "Ünï",
        "02134",
        "2024-01-01",
        '"' + 'q""' * 3000 + '"',
    ],
}


def md5(text: object) -> str:
    return hashlib.md5(str(text).encode()).hexdigest()


def create_arrow_table(columns: dict[str, str], rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the given column types. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        rows, pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    )


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write an archive as Parquet files. Omitted tables are written empty."""
    for name, columns in COLUMNS.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables from low-cardinality keys and edge-case values, so ties, nulls and duplicates are common."""
    rng = random.Random(seed)

    def generate_rows(count: int, **value_pools: list) -> list[dict]:
        rows = [
            {name: rng.choice(pool) for name, pool in value_pools.items()}
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 8)

    timestamps = [
        datetime(2022, 12, 31, 23, tzinfo=UTC),
        datetime(2023, 3, 1, tzinfo=UTC),
        None,
    ]
    text_pools = {
        "name": NAMES + EDGE_CASE_STRINGS[:3],
        "address": EDGE_CASE_STRINGS,
        "city": EDGE_CASE_STRINGS,
        "state": STATES,
        "zip": ZIPS,
    }
    emails = [f"{i}@shop.test" for i in range(150)] + [
        "A@shop.test",
        " a@shop.test",
        "",
        None,
    ]
    product_keys = [md5(i) for i in range(25)] + [None]
    stored_products = generate_rows(
        45,
        product_sk=product_keys,
        product_id=[*range(1, 15), None],
        price=[
            Decimal(5),
            Decimal(73),
            Decimal(0),
            Decimal(-1),
            Decimal(9_999_999_999),
            None,
        ],
        title=EDGE_CASE_STRINGS,
        category=CATEGORIES,
        vendor=VENDORS,
        created_at=timestamps,
        is_current=[0, 1],
    )
    product_drops = generate_rows(
        70,
        id=[*range(2, 19), None],
        created_at=TIMESTAMPS,
        category=CATEGORIES,
        price=PRICES,
        title=EDGE_CASE_STRINGS,
        vendor=VENDORS,
        drop_date=DROPS[1:],
    )
    stored_products.append(
        {
            "product_sk": md5("1:10.0:::"),
            "product_id": 1,
            "price": Decimal(10),
            "is_current": 0,
        }
    )
    reverting_prices = zip([10.0, 12.0, 10.0, 10.0], DROPS[1:])
    product_drops += [
        {"id": 1, "price": price, "drop_date": drop_date}
        for price, drop_date in reverting_prices
    ]
    return {
        "user_drops": generate_rows(
            90,
            id=[*range(2, 30), None],
            email=emails,
            birth_date=BIRTH_DATES,
            created_at=TIMESTAMPS,
            drop_date=DROPS[1:],
            **text_pools,
        ),
        "product_drops": product_drops,
        "order_drops": generate_rows(
            700,
            id=[*range(400), 2**63 - 1, -(2**63), None, None],
            created_at=TIMESTAMPS,
            user_id=[1] * 12 + [*range(2, 24), 99, None],
            product_id=[1] * 8 + [*range(2, 20), None],
            discount=DISCOUNTS,
            quantity=QUANTITIES,
            drop_date=DROPS,
        ),
        "stored_users": generate_rows(
            50,
            user_sk=[md5(i) for i in range(30)] + [None],
            user_id=[*range(1, 16), 77, None],
            email=emails,
            birth_date=[
                date(2000, 2, 29),
                date(2000, 2, 29),
                date(1913, 3, 1),
                date(2023, 3, 1),
                None,
            ],
            created_at=timestamps,
            **text_pools,
        ),
        "stored_products": stored_products,
        "stored_orders": generate_rows(
            300,
            order_sk=[md5(i) for i in range(300)] + [None],
            date_sk=DATE_KEYS * 4 + INVALID_DATE_KEYS,
            user_sk=[md5(1)] * 15 + [md5(i) for i in range(35)],
            product_sk=[*product_keys, "unknown"],
            order_id=[*range(300, 600), None, None, None],
            discount=[
                None,
                None,
                Decimal("0.00"),
                Decimal("1.25"),
                Decimal("-0.50"),
                Decimal("99.99"),
            ],
            quantity=QUANTITIES,
        ),
        "etl_metadata": [
            {"etl_name": "sales", "loaded_until": date(2023, 11, 5)},
            {"etl_name": "Sales", "loaded_until": DROPS[-1]},
            {"etl_name": "sales ", "loaded_until": None},
            {"etl_name": "it's", "loaded_until": DROPS[1]},
        ],
        "csv_lines": _generate_edge_case_lines(rng),
    }


def _get_field_values(feed: Feed, name: str) -> list[str | None]:
    return (
        TIMESTAMPS[:-3]
        if name == "created_at"
        else CSV_VALUES[feed.columns.get(name, "string")]
    )


def _generate_edge_case_lines(rng: random.Random) -> list[dict]:
    folders = [
        f"{base}/2024-0{month}-01"
        for base in ("a", "b/2020-01-01", "A ")
        for month in (1, 2, 3)
    ]
    rows = []
    for folder in [*folders, "a/2024-02-30", "/2024-01-01", "undated"]:
        for feed in FEEDS:
            if rng.random() < 0.07:
                continue
            columns = list(feed.columns)
            if rng.random() < 0.5:
                columns = rng.choice(
                    [
                        columns[::-1],
                        columns[1:],
                        columns[:-1],
                        [*columns, "extra", ""],
                        [*columns, "id"],
                    ]
                )
            header = ",".join(
                rng.choice([name, name, name.upper(), f'"{name}"']) for name in columns
            )
            lines = [rng.choice([header] * 12 + ["", f'"{header}', None])]
            for _ in range(rng.choice([0, 1, 2, 25, 25])):
                line = ",".join(
                    rng.choice(_get_field_values(feed, name)) or "" for name in columns
                )
                malformed_lines = [
                    "",
                    " ",
                    header,
                    f"{line},",
                    f'{line}"',
                    f'"x"y{line}',
                    line[:9],
                ]
                lines.append(rng.choice([line] * 16 + malformed_lines))
            path = f"{folder}/{feed.file_name}"
            rows += [
                {"path": path, "line_no": n, "line": line}
                for n, line in enumerate(lines, 1)
                if line is not None
            ]
    return [
        *rows,
        {"path": "a/2024-01-01/notes.txt", "line_no": 2, "line": "no header"},
    ]
