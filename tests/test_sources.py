"""Reading delivered files. Their names and corrupted lines are made up for the tests."""

import gzip
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import pytest

from martwright.previews.queries import new_facts, read_products_with_inferred_schema
from martwright.schema import ORDERS, PRODUCTS, USERS
from martwright.scratch import materialize
from martwright.sources.archive import Archive
from martwright.sources.files import FileSystem
from martwright.sources.landing import Delivery, Landing, UnusableDelivery
from martwright.sources.lines import (
    parse_data_lines,
    filter_feed_lines,
    get_malformed_lines,
    read_lines,
    scan_orders,
    scan_products,
    scan_users,
)
from tests.archives import write_archive
from tests.comparing import collect_multiset, collect_sorted_column, get_query_plan
from tests.shop import APR, FEB, JAN, MAR, write_drop


def read_delivery(spark, feed, *paths, **options):
    return Delivery.of(spark, feed, map(str, paths), **options).read()


def test_columns_are_matched_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufeffZIP,extra,"Id",name,name\n02134,x,1,"Velt, ""Ansa""\\",other\n'
    )
    (tmp_path / "b.csv").write_text("id,city\r\n2,Quellby\r\n")
    df = read_delivery(spark, USERS, tmp_path / "a.csv", tmp_path / "b.csv").select(
        "id", "name", "zip", "city"
    )
    assert collect_multiset(df) == Counter(
        [(1, 'Velt, "Ansa"\\', "02134", None), (2, None, None, "Quellby")]
    )


def test_invalid_value_becomes_null_and_raw_line_is_preserved(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("id,quantity\n1,two\n2,2\n")
    df = read_delivery(spark, ORDERS, tmp_path / "orders.csv").select(
        "id", "quantity", "unparsed_line"
    )
    assert collect_multiset(df) == Counter([(1, None, "1,two"), (2, 2, None)])


@pytest.mark.parametrize("multiline", [False, True])
def test_wrong_field_count_yields_null_id(spark, tmp_path, multiline):
    (tmp_path / "products.csv").write_text(
        'id,price,title\n1,2.5\n2,2.5,Lamp,extra\n3,free,"Lamp, red"\n4,,""\n'
    )
    df = read_delivery(spark, PRODUCTS, tmp_path / "products.csv", multiline=multiline)
    assert collect_sorted_column(df, "id") == [None, None, 3, 4]
    assert collect_sorted_column(df.filter("id IS NULL"), "unparsed_line") == [
        "1,2.5",
        "2,2.5,Lamp,extra",
    ]


def test_loader_enforces_strict_csv_and_number_formats(spark, tmp_path):
    lines = [
        "id,price,vendor",
        '1,10,"Vendor, cut of',
        '2,10,"a"b',
        " 5 ,1e1,ok",
        "id,price,vendor",
    ]
    (tmp_path / "products.csv").write_text("\n".join(lines))
    df = read_delivery(spark, PRODUCTS, tmp_path / "products.csv").select(
        "id", "price", "vendor"
    )
    assert collect_multiset(df) == {(None, None, None): 2, (5, None, "ok"): 1}


@pytest.mark.parametrize(
    ("feed", "scan"),
    [(ORDERS, scan_orders), (PRODUCTS, scan_products), (USERS, scan_users)],
)
def test_batch_and_streaming_reads_match_line_validation(
    spark, awkward_archive, tmp_path, feed, scan
):
    lines_by_file = defaultdict(dict)
    for path, line_no, line in filter_feed_lines(
        Archive(spark, awkward_archive).lines(), feed
    ).collect():
        lines_by_file[path][line_no] = line
    landing = Landing(spark, str(tmp_path / "landing"))
    Path(landing.path(feed, JAN)).mkdir(parents=True)
    for part, lines in enumerate(lines_by_file.values()):
        text = "".join(
            f"{lines.get(line_no, '')}\n" for line_no in range(1, max(lines) + 1)
        )
        Path(landing.path(feed, JAN), f"part-{part}.csv").write_text(text)
    stream_writer = landing.stream(feed).writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    stream_writer.trigger(availableNow=True).start(
        str(tmp_path / "streamed")
    ).awaitTermination()
    batch_df = materialize(
        read_delivery(spark, feed, landing.path(feed, JAN), any_header=True), "loaded"
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "streamed"))
    ) == collect_multiset(batch_df)

    parsed_df = parse_data_lines(
        filter_feed_lines(Archive(spark, awkward_archive).lines(), feed)
    )
    malformed_lines = collect_sorted_column(get_malformed_lines(parsed_df), "line")
    value_column = {ORDERS: "quantity", PRODUCTS: "price", USERS: "zip"}[feed]
    valid_rows = collect_multiset(
        scan(parsed_df).select(f"{feed.name[:-1]}_id", value_column)
    )
    assert malformed_lines and collect_multiset(
        batch_df.select("id", value_column)
    ) == valid_rows + Counter({(None, None): len(malformed_lines)})
    assert (
        list(
            Counter(malformed_lines)
            - Counter(
                collect_sorted_column(batch_df.filter("id IS NULL"), "unparsed_line")
            )
        )
        == []
    )


def test_inferred_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,category,vendor,price\n1,Lamps,7,10\n")
    (tmp_path / "b.csv").write_text("price,Vendor,category,id\n2.5,Vexo,Tools,2\n")
    df = Delivery.of(
        spark, PRODUCTS, [f"{tmp_path}/a.csv", f"{tmp_path}/b.csv"]
    ).read_inferred()
    assert collect_multiset(df) == Counter(
        [(1, "Lamps", "7", 10.0), (2, "Tools", "Vexo", 2.5)]
    )


def test_files_from_another_csv_writer_are_read_exactly(spark, tmp_path):
    names = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product('a ,"\\', repeat=length)
    ]
    write_drop(
        tmp_path,
        JAN,
        users=[{"id": user_id, "name": name} for user_id, name in enumerate(names)],
    )
    assert collect_multiset(
        Landing(spark, str(tmp_path)).delivery(USERS).read().select("id", "name")
    ) == Counter(enumerate(names))


def test_reads_directory_of_compressed_part_files(spark, tmp_path):
    feed_dir = tmp_path / "2020-05-05" / "2024-02-01" / "orders.csv"
    feed_dir.mkdir(parents=True)
    for part in (1, 2):
        (feed_dir / f"part-{part}.csv.gz").write_bytes(
            gzip.compress(f"id,quantity\n{part},5\n".encode())
        )
    assert collect_multiset(
        read_delivery(spark, ORDERS, feed_dir).select("id", "drop_date")
    ) == Counter([(1, FEB), (2, FEB)])


def test_multiline_option_preserves_embedded_newlines(spark, tmp_path):
    (tmp_path / "users.csv").write_text('id,address\n1,"first\nsecond"\n')
    assert collect_sorted_column(
        read_delivery(spark, USERS, tmp_path / "users.csv", multiline=True), "address"
    ) == ["first\nsecond"]


def test_equivalent_paths_are_deduplicated(spark, landing):
    path = landing.path(USERS, MAR)
    assert (
        read_delivery(
            spark, USERS, path, f"file:{path}", path.replace("/users", "/./users")
        ).count()
        == 1
    )


@pytest.mark.parametrize("text", ["", "id,name\n"], ids=["empty", "header only"])
def test_file_without_data_yields_no_rows(spark, tmp_path, text):
    (tmp_path / "users.csv").write_text(text)
    assert read_delivery(spark, USERS, tmp_path / "users.csv").count() == 0


def test_missing_file_or_id_column_raises(spark, tmp_path):
    (tmp_path / "users.csv").write_text("key,name\n1,Bo\n")
    with pytest.raises(UnusableDelivery, match="no id column"):
        read_delivery(spark, USERS, tmp_path / "users.csv")
    with pytest.raises(UnusableDelivery, match="does not exist"):
        read_delivery(spark, USERS, tmp_path / "absent.csv")


def test_only_iso_date_directories_are_listed_as_drops(spark, landing):
    for name in ("2024-02-30", "20240401", "archive"):
        Path(landing.base, name).mkdir()
    write_drop(landing.base, APR, users=[])
    assert landing.drops() == [JAN, FEB, MAR, APR]
    assert landing.drops(after=FEB.replace(day=15)) == [MAR, APR]
    assert landing.missing_files(APR) == [
        landing.path(PRODUCTS, APR),
        landing.path(ORDERS, APR),
    ]
    assert Landing(spark, f"{landing.base}/absent").drops() == []


def test_listing_preserves_special_characters_and_skips_hidden_files(spark, tmp_path):
    directory = tmp_path / "a, b"
    directory.mkdir()
    fs = FileSystem(spark, str(directory))
    assert fs.names(str(directory)) == []
    for name in ("x,y", "{z}", "ü 1%", "_SUCCESS", ".crc"):
        (directory / name).touch()
    assert fs.names(f"{directory}/") == ["x,y", "{z}", "ü 1%"]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 801)
    ]
    (tmp_path / "shop").mkdir()
    (tmp_path / "shop" / "orders.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "notes.txt").write_text("not a feed\n")
    assert collect_multiset(
        read_lines(session, str(tmp_path)).select("line_no", "line")
    ) == Counter(enumerate(lines, 1))


def test_replay_round_trips_special_characters(spark, tmp_path):
    alphabet = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "\x85",
        "\u2028",
        "\uffff",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    users = [
        {"id": user_id, "name": text, "created_at": text, "drop_date": JAN}
        for user_id, text in enumerate(texts)
    ]
    archive = Archive(
        spark, write_archive(tmp_path, user_drops=[*users, {"drop_date": FEB}])
    )
    assert collect_multiset(
        archive.land([USERS]).delivery(USERS).read()
    ) == collect_multiset(archive.drops(USERS))


def test_schema_inference_round_trips_exported_values(spark, small_archive):
    inferred_df = read_products_with_inferred_schema(spark, small_archive)
    assert (
        dict(inferred_df.dtypes).items()
        >= {"id": "int", "price": "double", "title": "string"}.items()
    )
    exported_df = Archive(spark, small_archive).drops(PRODUCTS).replace("", None)
    assert collect_multiset(inferred_df) == collect_multiset(
        exported_df.select(*PRODUCTS.columns)
    )


def test_key_lookups_prune_columns_and_push_down_is_current_filter(
    spark, small_archive
):
    plan = get_query_plan(new_facts(spark, small_archive))
    assert "ReadSchema: struct<user_sk:string,user_id:bigint>" in plan
    assert (
        "ReadSchema: struct<product_sk:string,product_id:bigint,is_current:int>" in plan
    )
    assert "EqualTo(is_current,1)" in plan
