"""Read and write full-size CSV exports on shared storage, validating every record before use.

A feed is a file or folder matching one of the feed's file names. If each line is one valid record,
Spark's CSV reader loads it directly. Otherwise, the lines are first assembled into records.
"""

import uuid
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat,
    is_valid_utf8,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from starloom.concurrency import run_concurrently
from starloom.filesystem import SharedPath
from starloom.functions import csv_text
from starloom.schemas import FEED_FILE_NAMES, FEEDS, Table
from starloom.scratch import materialize
from starloom.sources.csv_lines import (
    assemble_records,
    ends_with_lf,
    line_size,
    read_lines,
)
from starloom.sources.feeds import Feeds
from starloom.sources.landed_files import bind_fields


class MissingFeedError(FileNotFoundError):
    """Raised when an export is missing one of the four feeds."""


class BadRecord(ValueError):
    """Raised for a wrong field count, a stray or unclosed quote, or a value that fails to cast."""


def locate_feed(spark: SparkSession, folder: str, feed: str) -> str:
    for name in FEED_FILE_NAMES[feed]:
        if (path := SharedPath(spark, folder) / name).exists():
            return str(path)
    names = " or ".join(FEED_FILE_NAMES[feed])
    raise MissingFeedError(f"the {feed} feed is missing: no {names} in {folder}")


def read_csv_feed(
    spark: SparkSession, path: str, table: Table, header: bool = True
) -> DataFrame:
    """Read CSV files in the ``csv_text`` dialect, mapping fields to the schema by position.

    All records are validated eagerly, and a bad record raises ``BadRecord``. Each file is
    decoded as UTF-8 if entirely valid, otherwise as Latin-1. Files are split across tasks even if
    they contain multiline records.
    """
    lines_df = read_lines(spark, path)
    if encoding := _detect_single_line_encoding(lines_df, table, header):
        return _read_single_line_csv(spark, path, table, header, encoding)

    typed_columns, is_bad = bind_fields(table)
    records_df = assemble_records(lines_df).where(col("record_no") >= int(header))
    parsed_df = records_df.withColumn("fields", csv_text.split_fields(col("record")))
    error_location = when(is_bad, struct("file", "record_no")).alias("fault")
    parsed_df = materialize(parsed_df.select(error_location, *typed_columns), "records")
    if first_error := parsed_df.agg(F.min("fault")).first()[0]:
        record_no = first_error.record_no + (not header)
        raise BadRecord(
            f"record {record_no} of {unquote(first_error.file)} does not fit {table.name}"
        )
    return parsed_df.drop("fault")


def _detect_single_line_encoding(
    lines_df: DataFrame, table: Table, header: bool
) -> str | None:
    """Return the encoding if all files share it and each line is one valid record, else ``None``."""
    line = col("line")
    position = struct("split", "place")
    lines_df = lines_df.withColumn(
        "record", csv_text.strip_line_ending(concat(line, lit("\n")))
    )
    lines_df = lines_df.withColumn("fields", csv_text.split_fields(col("record")))
    needs_fallback = (
        isnull("fields") | col("record").contains("\r") | ~line.contains(",")
    )
    last_bad_position = F.max(when(bind_fields(table)[1], position))
    all_records_valid = last_bad_position.isNull() | (
        (last_bad_position == F.min(position)) & lit(header)
    )
    ends_with_cr = max_by(line.endswith("\r"), position) & ~ends_with_lf(
        F.sum(line_size())
    )
    files_df = lines_df.groupBy("file", "file_size").agg(
        (~bool_or(needs_fallback) & ~ends_with_cr & all_records_valid).alias("plain"),
        bool_and(is_valid_utf8(line)).alias("utf8"),
    )
    encoding = when(col("plain"), when(col("utf8"), "UTF-8").otherwise("ISO-8859-1"))
    encodings = [row[0] for row in files_df.select(encoding).distinct().collect()] or [
        "UTF-8"
    ]
    return encodings[0] if len(encodings) == 1 else None


def _read_single_line_csv(
    spark: SparkSession, path: str, table: Table, header: bool, encoding: str
) -> DataFrame:
    raw_df = spark.read.schema(
        ", ".join(f"{name} string" for name in table.columns)
    ).csv(
        path,
        header=header,
        encoding=encoding,
        escape='"',
        # Left at its default, this drops NUL characters from quoted fields.
        charToEscapeQuoteEscaping='"',
        mode="FAILFAST",
        # Use a null marker that no file contains so quoted empty fields remain empty strings.
        nullValue=uuid.uuid4().hex,
    )
    return raw_df.withColumns(
        {
            name: csv_text.cast_field(col(name), dtype)
            for name, dtype in table.types.items()
        }
    )


def read_csv_export(spark: SparkSession, folder: str) -> Feeds:
    """Return an export's four feeds. Raises ``MissingFeedError`` immediately if any is missing."""
    paths = {feed: locate_feed(spark, folder, feed) for feed in FEEDS}
    return Feeds(lambda feed: read_csv_feed(spark, paths[feed], FEEDS[feed]))


def write_csv_feed(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV files that round-trip losslessly through ``read_csv_feed``."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_csv_export(spark: SparkSession, feeds: Feeds, folder: str) -> None:
    def write_feed(feed: str) -> None:
        write_csv_feed(feeds.open(feed), f"{folder}/{FEED_FILE_NAMES[feed][0]}")

    run_concurrently(spark, [partial(write_feed, feed) for feed in FEEDS])
