"""Test file decoding, validation and staging against a pure-Python reference parser."""

from decimal import Decimal
from hashlib import sha256

import pytest

from starloom.jobs import JOBS
from starloom.schemas import FEEDS
from starloom.sources import landed_files
from starloom.sources.feeds import read_landed_files
from starloom.sources.store import TableStore
from starloom.streaming import intake
from tests import plain_csv
from tests.support import (
    assert_same_rows,
    read_input,
    rows_of,
    sample_folder,
    write_inputs,
)

# All files below are synthetic, and most are deliberately malformed.
PRICES = [
    "1.005",
    "-1.005",
    "0.0049",
    "2.37e-05",
    "1.5E1",
    ".5",
    "5.",
    "+5",
    "99999999.994",
    "",
]
PRICES += [
    "0e99",
    "1e-99999999",
    "99999999.995",
    "1e99999",
    '"12,50"',
    " 1",
    "NaN",
    '""',
    "１",
]
DATES = [
    "2019-02-28",
    "2019-02-29",
    "2019-2-28",
    "2019-02-28 ",
    "0000-01-01",
    "0001-01-01",
    "2019",
]
CODES = [
    "+7",
    "007",
    "-2147483648",
    "2147483648",
    "7.0",
    '"7"',
    '"7\n"',
    "7\r",
    "0" * 30 + "7",
]
FLAGS = ["1.0", "NaN", "-Infinity", "+Infinity", "1e2", "nan", "inf", "1d", "0x1p3"]
ARTICLE = "0108," + "," * 23
EDGE_CASE_FILES = [
    *(
        ("transactions.csv", f"h\n2019-01-01,c,0108,{price},1".encode())
        for price in PRICES
    ),
    *(("open-meteo.csv", f"h\n{date},1\n".encode()) for date in DATES),
    *(("open-meteo-2019.csv", f"h\r\n,{code}".encode()) for code in CODES),
    *(("customers.csv", f'h\n" c ",{flag},,"", nan ,,\r\n'.encode()) for flag in FLAGS),
    ("transactions.csv", b""),
    ("transactions.csv", b""),
    ("transactions.csv", b"\xef\xbb\xbf"),
    ("transactions.csv", b"only,a,header"),
    ("transactions.csv", b'\xef\xbb\xbf"two\nlines"\n,,,,\n,a\rb,,,32767\n'),
    ("transactions.csv", b"h\n,,,,\n\n,,,,\n,,,\n,,,,,\n,,,,32768\n"),
    (
        "transactions.csv",
        b'h\n,st"ray,,,\n,,,,\n,"closed"early,,,\n,,,,\n,"open,,,\n,,,,\n',
    ),
    (
        "articles.csv",
        f'h\r\n{ARTICLE}"Näver, ""x""\r\n\\"\r\n{ARTICLE}NULL'.encode("utf-8-sig"),
    ),
    (
        "articles.csv",
        f'h\n{ARTICLE}"{"long, " * 20_000}é"\n{ARTICLE}""""\n'.encode("latin-1"),
    ),
    ("articles.csv", f"h\n{ARTICLE}".encode() + b'"' * 40_000),
    ("articles.csv", f"h\n{ARTICLE}\U0001f9e5 \x85\x00".encode()),
    ("notes.txt", b"\xef\xbb\xbfmarked but not UTF-8 \xe5"),
    ("Articles.csv", b"half a pair \xed\xa0\x80, too long \xc0\x80"),
]


@pytest.fixture(scope="module", params=["odd", "sample"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_folder("sf0.1")
    files = [
        (n, name, "2020-01-01", content)
        for n, (name, content) in enumerate(EDGE_CASE_FILES)
    ]
    return write_inputs(tmp_path_factory.mktemp("files"), feed_files=files)


def iter_parsed_files(folder: str):
    for file in read_input(folder, "feed_files"):
        if feed := plain_csv.FEED_BY_FILE_NAME.get(file["file_name"]):
            yield file, feed, plain_csv.parse(file["content"], feed)


def test_detects_encodings_and_stores_decoded_text(spark, folder, tmp_path):
    decoded = {
        f["file_id"]: plain_csv.decode(f["content"])
        for f in read_input(folder, "feed_files")
    }
    expected = [
        (
            file_id,
            encoding,
            len(text),
            sum(c > "\x7f" for c in text),
            sha256(text.encode()).hexdigest(),
        )
        for file_id, (encoding, text) in decoded.items()
    ]
    report_df = landed_files.detect_file_encodings(spark, folder, str(tmp_path))
    assert_same_rows(rows_of(report_df), expected)
    stored_rows = TableStore(spark, str(tmp_path)).read("file_texts").collect()
    assert {row.file_id: (row.encoding, row.text) for row in stored_rows} == decoded


def test_every_record_is_validated(spark, folder):
    expected = []
    for file, feed, records in iter_parsed_files(folder):
        invalid = [number for number, record in enumerate(records, 1) if record is None]
        first_invalid = min(invalid, default=None)
        expected.append(
            (
                file["file_id"],
                feed,
                len(records),
                len(invalid),
                first_invalid,
                not invalid,
            )
        )
    assert_same_rows(rows_of(landed_files.validate_feed_files(spark, folder)), expected)


@pytest.mark.parametrize("feed", FEEDS)
def test_only_fully_valid_files_are_staged(spark, folder, feed):
    expected = [
        (file["file_id"], *record)
        for file, file_feed, records in iter_parsed_files(folder)
        if file_feed == feed and None not in records
        for record in records
    ]
    assert expected
    assert_same_rows(rows_of(JOBS[f"stage_{feed}"](spark, folder)), expected)


def test_prices_round_half_away_from_zero(spark, tmp_path):
    content = b"h\n,,1,1.005,\n,,2,-1.005,\n,,3,0.0049,\n,,4,2.37e-05,\n"
    folder = write_inputs(
        tmp_path, feed_files=[(1, "transactions.csv", "2020-01-01", content)]
    )
    staged_rows = (
        landed_files.stage_transactions(spark, folder).orderBy("article_id").collect()
    )
    assert [row.price for row in staged_rows] == [
        Decimal("1.01"),
        Decimal("-1.01"),
        0,
        0,
    ]


def test_files_are_staged_directly_from_landing_folder(spark, tmp_path):
    for sender, code in (("north", "71"), ("south", "rain")):
        (tmp_path / sender).mkdir()
        (tmp_path / sender / "open-meteo.csv").write_text(f"h\n,{code}\n")
    files_df = read_landed_files(spark, str(tmp_path), landed_files.FEED_FILES)
    assert files_df.dtypes == list(landed_files.FEED_FILES.types.items())
    assert rows_of(landed_files.stage_files(files_df, "weather").drop("file_id")) == [
        (None, 71)
    ]


def test_streamed_files_are_deduplicated_by_content(spark, folder, tmp_path):
    files_by_content = {}
    for file, feed, records in iter_parsed_files(folder):
        if feed == "transactions":
            files_by_content.setdefault(file["content"], ([], records))[0].append(
                file["file_id"]
            )
    expected = []
    for content, (file_ids, records) in files_by_content.items():
        staged = [] if None in records else records
        outcome = (
            None not in records,
            len(staged),
            sum(record[3] or 0 for record in staged),
        )
        expected.append(
            (sha256(content).hexdigest(), len(file_ids), min(file_ids), *outcome)
        )
    assert_same_rows(
        rows_of(intake.stream_file_intake(spark, folder, str(tmp_path))), expected
    )

    quarantined = TableStore(spark, str(tmp_path)).read(intake.REFUSED_FILES).collect()
    rejected = [
        content for content, (_, records) in files_by_content.items() if None in records
    ]
    assert sorted(row.content for row in quarantined) == sorted(rejected)
