"""Test ZIP bundle extraction and loading against a plain Python reference implementation."""

import hashlib
import io
import math
import zipfile
import zlib
from collections import Counter

import pytest

from starloom.plans.bundle_load import STATUSES, bundle_etl_run
from starloom.schemas import FEED_FILE_NAMES, STAR_TABLES
from starloom.sources import archives
from starloom.sources.csv_exports import BadRecord, MissingFeedError, read_csv_export
from starloom.sources.store import TableStore
from tests import plain_csv
from tests.shops import make_zip
from tests.support import (
    assert_same_rows,
    make_df,
    read_input,
    rows_of,
    sample_folder,
    write_inputs,
)

# All bundles below are synthetic test data; most are intentionally invalid.
VALID_MEMBERS = {
    "transactions.csv": b"h\n2019-01-01,c1,1,5,1\n2019-01-01,c1,1,5,1\n2019-01-01,c9,1,-1,\n",
    "customers.csv": b"h\nc1,1.0,,,,121,b\nc2,,,,,30.5,xyz\n",
    "articles.csv": b"h\n" + (b"1" + b"," * 24 + b'"n\xe4ver\nsold"\n') * 2,
    "open-meteo.csv": b"h\n2019-01-01,3\n2020-01-01,3\n2020-01-01,3\n",
}


def make_bundle_with_line(name: str, line: bytes) -> bytes:
    return make_zip(
        *(VALID_MEMBERS | {name: VALID_MEMBERS.get(name, b"h\n") + line}).items()
    )


def make_bundle_with_corrupt_extra_member() -> bytes:
    content = io.BytesIO(make_zip(*VALID_MEMBERS.items()))
    with zipfile.ZipFile(content, "a") as archive:
        archive.writestr("notes.txt", "all is well")
    return content.getvalue().replace(b"all is well", b"all is lost")


EDGE_CASE_BUNDLES = [
    make_zip(*VALID_MEMBERS.items()),
    make_zip(*VALID_MEMBERS.items()),
    make_zip(*((name, b"") for name in VALID_MEMBERS)),
    make_zip(("customers.csv", b"h\nsuperseded"), *VALID_MEMBERS.items()),
    make_zip(*((f"export/{name}", content) for name, content in VALID_MEMBERS.items())),
    make_zip(("transactions.csv", b"h\nbad")),
    make_zip(),
    make_zip(*VALID_MEMBERS.items())[:-30],
    b"",
    make_bundle_with_corrupt_extra_member(),
    make_bundle_with_line("open-meteo-2019.csv", b"2019-01-01,rain"),
    make_bundle_with_line("open-meteo.csv", b"2019-01-01,3"),
    make_bundle_with_line("articles.csv", b"," * 24),
    make_bundle_with_line("customers.csv", b"c1,,,,,,"),
    make_bundle_with_line("customers.csv", b'"",,,,,,'),
    make_bundle_with_line("customers.csv", b"c9,,,,,,"),
    make_bundle_with_line("transactions.csv", b"2019-01-01,c1,1,,1"),
    make_bundle_with_line("transactions.csv", b"2019-01-01,c1,1,1,"),
    make_bundle_with_line("transactions.csv", b"2019-01-01,c2,1,-0.004,1"),
]


@pytest.fixture(scope="module", params=["odd", "sample"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_folder("sf0.1")
    bundles = [
        (n, "feeds.zip", "2020-01-01", content)
        for n, content in enumerate(EDGE_CASE_BUNDLES)
    ]
    return write_inputs(tmp_path_factory.mktemp("bundles"), feed_bundles=bundles)


def extract_feeds(content: bytes) -> dict | None:
    """Return each feed's file name and bytes, or ``None`` if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = {
            member.filename: archive.read(member) for member in archive.infolist()
        }
    except (zipfile.BadZipFile, zlib.error):
        return None
    preferred_last = reversed(plain_csv.FEED_BY_FILE_NAME.items())
    return {
        feed: (name, members[name]) for name, feed in preferred_last if name in members
    }


def iter_unpacked_bundles(folder: str):
    for bundle in read_input(folder, "feed_bundles"):
        yield bundle["bundle_id"], extract_feeds(bundle["content"])


def has_region(postal_code: str | None) -> bool:
    try:
        int(postal_code or "", 16)
    except ValueError:
        return False
    return True


def load_in_python(feed_files: dict | None) -> tuple:
    if feed_files is None or len(feed_files) < 4:
        return ("unreadable" if feed_files is None else "missing_feed",)
    feeds = {
        feed: plain_csv.parse(content, feed)
        for feed, (_, content) in feed_files.items()
    }
    if any(None in records for records in feeds.values()):
        return ("bad_record",)
    article_ids = {record[0] for record in feeds["articles"]}
    customer_counts = Counter(record[0] for record in feeds["customers"])
    day_counts = Counter(
        date for date, _ in feeds["weather"] if date and date.year == 2019
    )
    sales = [
        (price, channel)
        for date, customer, article, price, channel in feeds["transactions"]
        if date
        and date.year == 2019
        and customer in customer_counts
        and article in article_ids
    ]
    has_duplicates = any(count > 1 for count in (customer_counts + day_counts).values())
    has_bad_sale = any(
        price is None or price < 0 or channel is None for price, channel in sales
    )
    if (
        None in article_ids
        or not all(customer_counts)
        or has_duplicates
        or has_bad_sale
    ):
        return ("constraint",)
    ages = [
        math.nan if record[5] is None else record[5] for record in feeds["customers"]
    ]
    unknown_ages = sum(not -1 < age < 121 for age in ages)
    missing_regions = sum(not has_region(record[6]) for record in feeds["customers"])
    return (
        "loaded",
        len(article_ids),
        len(customer_counts),
        365,
        len(sales),
        unknown_ages,
        missing_regions,
    )


def test_members_are_extracted_unchanged(spark, folder, tmp_path):
    target = tmp_path / "with space å"
    expected, expected_files = [], {}
    for bundle_id, feed_files in iter_unpacked_bundles(folder):
        for feed in FEED_FILE_NAMES:
            outcome = (
                "unreadable" if feed_files is None else "missing",
                None,
                None,
                None,
            )
            if feed_files and feed in feed_files:
                name, content = feed_files[feed]
                outcome = (
                    "found",
                    name,
                    len(content),
                    hashlib.sha256(content).hexdigest(),
                )
                expected_files[target / "landing" / f"bundle_id={bundle_id}" / name] = (
                    content
                )
            expected.append((bundle_id, feed, *outcome, len(feed_files or ()) == 4))
    assert_same_rows(
        rows_of(archives.extract_bundles(spark, folder, str(target))), expected
    )
    assert {
        path: path.read_bytes() for path in target.glob("landing/*/*")
    } == expected_files


def test_bundles_are_loaded_or_rejected_independently(spark, folder, tmp_path):
    outcomes = {
        bundle_id: load_in_python(feed_files)
        for bundle_id, feed_files in iter_unpacked_bundles(folder)
    }
    assert {outcome[0] for outcome in outcomes.values()} == set(STATUSES)
    expected = [
        (n, *outcome, *[None] * (7 - len(outcome))) for n, outcome in outcomes.items()
    ]
    assert_same_rows(rows_of(bundle_etl_run(spark, folder, str(tmp_path))), expected)

    store = TableStore(spark, str(tmp_path))
    sales_counts = {
        n: outcome[4] for n, outcome in outcomes.items() if outcome[0] == "loaded"
    }
    for table in STAR_TABLES:
        stored_bundles = store.read(table.name).select("bundle_id").distinct().collect()
        assert {row.bundle_id for row in stored_bundles} <= sales_counts.keys()
    fact_ids = [
        (n, fact_id + 1)
        for n, count in sales_counts.items()
        for fact_id in range(count)
    ]
    assert_same_rows(
        rows_of(store.read("fact_sales").select("bundle_id", "fact_id")), fact_ids
    )


def test_large_member_is_chunked_at_record_boundaries(spark):
    record = '7,"två\nrader ' + "ö" * 400 + '\n"\n'
    text = record * (3 * archives.BLOCK_BYTES // len(record.encode()))
    bundle = (
        1,
        "feeds.zip",
        "2020-01-01",
        make_zip(("articles.csv", text.encode("utf-8-sig"))),
    )
    members_df = archives.read_members(make_df(spark, archives.FEED_BUNDLES, [bundle]))
    chunks = [
        row.text
        for row in members_df.where("feed = 'articles'").orderBy("piece_no").collect()
    ]
    assert len(chunks) >= 3 and "".join(chunks) == text
    assert all(len(chunk) % len(record) == 0 for chunk in chunks)


# Both inputs intentionally contain an unbalanced quote.
@pytest.mark.parametrize(
    ("header", "intact"), [(b'day,co"de\n', True), (b'day,code\n"', False)]
)
def test_unbalanced_quote_does_not_cause_unbounded_buffering(spark, header, intact):
    content = header + b"2019-01-01,1234\n" * 2**22
    bundle = (1, "feeds.zip", "2020-01-01", make_zip(("open-meteo.csv", content)))
    members_df = archives.read_members(make_df(spark, archives.FEED_BUNDLES, [bundle]))
    max_length, total_length = members_df.selectExpr(
        "max(length(text))", "sum(length(text))"
    ).first()
    assert max_length < archives.BLOCK_BYTES + 20
    assert total_length == len(content if intact else header)


def test_extraction_rejects_spark_only_filesystem_config(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.file.endpoint", "elsewhere")
    try:
        with pytest.raises(ValueError, match="fs.file.endpoint"):
            archives.extract_members(
                make_df(spark, archives.FEED_BUNDLES, []), str(tmp_path)
            )
    finally:
        hadoop_conf.unset("fs.file.endpoint")


def test_full_year_archives_match_python_reference(spark, tmp_path):
    chunks = read_input(sample_folder("sf0.01"), "archive_pieces")
    chunks.sort(key=lambda chunk: chunk["piece_no"])

    def read_archive(path) -> dict[str, list]:
        archives.unpack_archive(spark, str(path), f"{path}.landed")
        feeds = read_csv_export(spark, f"{path}.landed")
        return {feed: rows_of(feeds.open(feed)) for feed in FEED_FILE_NAMES}

    for archive_id in {chunk["archive_id"] for chunk in chunks}:
        path = tmp_path / f"{archive_id}.zip"
        path.write_bytes(
            b"".join(c["content"] for c in chunks if c["archive_id"] == archive_id)
        )
        feed_files = extract_feeds(path.read_bytes())
        parsed = {
            feed: plain_csv.parse(data, feed)
            for feed, (_, data) in (feed_files or {}).items()
        }
        if len(parsed) == 4 and not any(None in records for records in parsed.values()):
            for feed, rows in read_archive(path).items():
                assert_same_rows(rows, parsed[feed])
        else:
            expected_error = BadRecord if len(parsed) == 4 else MissingFeedError
            with pytest.raises(
                zipfile.BadZipFile if feed_files is None else expected_error
            ):
                read_archive(path)
