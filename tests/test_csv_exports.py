import random

import pytest
from pyspark.sql.functions import col, substring_index, when

from starloom.functions import csv_text
from starloom.schemas import FEEDS, STG_CUSTOMERS, STG_TRANSACTIONS
from starloom.sources import archives, csv_exports, csv_lines, landed_files
from starloom.sources.feeds import Feeds
from tests import plain_csv
from tests.shops import make_zip
from tests.support import (
    assert_same_rows,
    make_df,
    get_query_plan,
    rows_of,
    sample_folder,
    settings,
)


@pytest.mark.parametrize("shop", ["messy_shop", "empty_shop", "sample"])
def test_csv_export_round_trips(spark, request, shop, tmp_path):
    folder = (
        sample_folder("sf0.01") if shop == "sample" else request.getfixturevalue(shop)
    )
    feeds = Feeds.in_folder(spark, folder)
    export_path = str(tmp_path / "with space å+%")
    csv_exports.write_csv_export(spark, feeds, export_path)
    reloaded_feeds = csv_exports.read_csv_export(spark, export_path)
    for feed in FEEDS:
        assert reloaded_feeds.open(feed).dtypes == feeds.open(feed).dtypes
        assert_same_rows(rows_of(reloaded_feeds.open(feed)), rows_of(feeds.open(feed)))


@pytest.mark.parametrize("line_break", ["", "\r", "\n", "\r\n"])
def test_edge_case_strings_round_trip(spark, tmp_path, line_break):
    texts = [
        None,
        "",
        " ",
        " x ",
        '"',
        '""',
        "\\",
        '\\"',
        "#",
        "a,",
        "NULL",
        "\ufeff",
        "a\0b",
    ]
    texts += ['"\0"', f"a{line_break}b", f"a{line_break}"]
    rows = [(text, None, None, text, None, None, text) for text in texts]
    path = str(tmp_path / "customers.csv")
    csv_exports.write_csv_feed(make_df(spark, STG_CUSTOMERS, rows).coalesce(1), path)
    assert_same_rows(
        rows_of(csv_exports.read_csv_feed(spark, path, STG_CUSTOMERS)), rows
    )


def test_reads_feed_with_mixed_encodings_and_line_endings(spark, tmp_path):
    single_line_csv = "ID,FN,Active,a,b,c,d\n" + "c,,,,,,\n" * 500 + 'Åsa,1.0,,"",,,\n'
    multiline_csv = single_line_csv + '"två\nrader",,,,,,x'
    contents = [
        text.replace("\n", line_ending).encode(encoding)
        for text in (single_line_csv, multiline_csv)
        for line_ending in ("\n", "\r\n")
        for encoding in ("utf-8", "utf-8-sig", "latin-1")
    ]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id}.csv").write_bytes(content)
    expected = [
        record
        for content in contents
        for record in plain_csv.parse(content, "customers")
    ]
    df = csv_exports.read_csv_feed(spark, str(tmp_path), STG_CUSTOMERS)
    assert_same_rows(rows_of(df), expected)


def test_large_headerless_file_is_split_into_partitions(spark, tmp_path):
    (tmp_path / "lines.csv").write_text('2019-01-01,"c",1,1.005,1\n' * 5_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        df = csv_exports.read_csv_feed(
            spark, str(tmp_path), STG_TRANSACTIONS, header=False
        )
        assert df.rdd.getNumPartitions() > 4 and "Scan csv" in get_query_plan(df)
        assert rows_of(df.groupBy().sum("price")) == [(5_050,)]


def test_large_multiline_file_is_split_into_partitions(spark, tmp_path):
    rows = [
        (f"c{n}", *[None] * 5, 'a,"\n' * (5_000 if n == 9 else n % 4))
        for n in range(4_000)
    ]
    path = str(tmp_path / "customers.csv")
    csv_exports.write_csv_feed(make_df(spark, STG_CUSTOMERS, rows).coalesce(1), path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        assert csv_lines.read_lines(spark, path).rdd.getNumPartitions() > 8
        assert_same_rows(
            rows_of(csv_exports.read_csv_feed(spark, path, STG_CUSTOMERS)), rows
        )


@pytest.mark.parametrize(
    "text",
    [
        "h,h\nc,,,,,,x\r\n,,,,,,\r\n",
        'h,h\r\n,,,,,,"x"\n,,,,,,',
        "h,h\n,,,,,,x\r",
        "\nc,,,,,,\n",
    ],
)
def test_line_endings_are_detected_per_record(spark, tmp_path, text):
    (tmp_path / "customers.csv").write_bytes(text.encode())
    df = csv_exports.read_csv_feed(spark, str(tmp_path), STG_CUSTOMERS)
    assert_same_rows(rows_of(df), plain_csv.parse(text.encode(), "customers"))


# These records are deliberately malformed for the test.
INVALID_VALUE_RECORDS = [",c,A1,1,1", ',c,1,"12,50",1', "2019-02-29,c,1,1,1"]
MALFORMED_RECORDS = [
    ",c,1,1",
    ",c,1,1,1,1",
    "",
    ',"c"x,1,1,1',
    ',x"y,1,1,1',
    ',c,1,1,"1',
    ",,,,\r,,,,",
]


@pytest.mark.parametrize("record", INVALID_VALUE_RECORDS + MALFORMED_RECORDS)
def test_bad_record_error_includes_file_and_record_number(spark, tmp_path, record):
    (tmp_path / "transactions.csv").write_text(f"a,b,c,d,e\n,,,,\n{record}\n,,,,\n")
    with pytest.raises(csv_exports.BadRecord, match="record 2 of .*/transactions.csv"):
        csv_exports.read_csv_feed(spark, str(tmp_path), STG_TRANSACTIONS)


def make_random_csv(rng: random.Random) -> bytes:
    """Generate a synthetic CSV file of seven-field records, some deliberately malformed."""
    valid_fields = ["", "å", '""', '"a,b"', '"\n"', '"x""\r\n,""\n\n"', "\r", '"\r"']
    fields = valid_fields * 5 + ['"', 'x"', '"a"b', '"""', ",", "\n"]
    records = [",,,".join(rng.choice(fields) for _ in range(3)) for _ in range(8)]
    text = "".join(
        record + rng.choice(["\n", "\r\n"]) for record in records[: rng.randrange(9)]
    )
    bom = rng.choice([b"", b"\xef\xbb\xbf"])
    return bom + text[: rng.choice([None, -1])].encode(rng.choice(["utf-8", "latin-1"]))


@pytest.mark.parametrize("block_bytes", [5, 64])
def test_all_readers_match_reference_across_split_boundaries(
    spark, tmp_path, monkeypatch, block_bytes
):
    rng = random.Random(block_bytes)
    contents = dict(enumerate(make_random_csv(rng) for _ in range(5 * block_bytes)))
    expected = [
        (n, record is None, *(record or [None] * 7))
        for n, content in contents.items()
        for record in plain_csv.parse(
            content.removeprefix(b"\xef\xbb\xbf"), "customers"
        )
    ]

    def assert_matches_reference(parsed_df) -> None:
        values = (when(~col("is_bad"), col(name)) for name in STG_CUSTOMERS.columns)
        assert_same_rows(
            rows_of(parsed_df.select(parsed_df.columns[0], "is_bad", *values)), expected
        )

    files = [
        (n, "customers.csv", "2020-01-01", content) for n, content in contents.items()
    ]
    assert_matches_reference(
        landed_files.parse_files(
            make_df(spark, landed_files.FEED_FILES, files), "customers"
        )
    )

    monkeypatch.setattr(archives, "BLOCK_BYTES", block_bytes)
    bundles = [
        (n, "feeds.zip", time, make_zip((name, content)))
        for n, name, time, content in files
    ]
    chunks_df = archives.read_members(make_df(spark, archives.FEED_BUNDLES, bundles))
    keys = ["bundle_id", "piece_no"]
    has_header = col("piece_no") == 0
    assert_matches_reference(
        landed_files.parse_records(chunks_df, keys, STG_CUSTOMERS, has_header)
    )

    for n, content in contents.items():
        (tmp_path / str(n)).write_bytes(content)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.files.maxPartitionNum": 8,
    }
    with settings(spark, split_conf):
        records_df = csv_lines.assemble_records(
            csv_lines.read_lines(spark, str(tmp_path))
        )
    values, is_bad = landed_files.bind_fields(STG_CUSTOMERS)
    records_df = records_df.withColumn("fields", csv_text.split_fields(col("record")))
    file_id = substring_index("file", "/", -1).cast("int").alias("n")
    assert_matches_reference(
        records_df.where("record_no > 0").select(
            file_id, is_bad.alias("is_bad"), *values
        )
    )


def test_accepts_alternate_weather_file_name_and_reports_missing_feed(spark, tmp_path):
    for name in ("transactions.csv", "customers.csv", "open-meteo.csv"):
        (tmp_path / name).touch()
    assert csv_exports.locate_feed(spark, str(tmp_path), "weather").endswith(
        "/open-meteo.csv"
    )
    with pytest.raises(csv_exports.MissingFeedError, match="the articles feed"):
        csv_exports.read_csv_export(spark, str(tmp_path))
