"""Decode, validate and stage individual CSV files that arrive as table rows.

Each file is split into records by the task that reads it. The records are then repartitioned so
that one very large file does not skew field casting and validation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    startswith,
    substr,
    when,
    zeroifnull,
)

from starloom.functions import csv_text
from starloom.operators.joins import lookup
from starloom.schemas import FEED_FILE_NAMES, FEEDS, Table
from starloom.scratch import materialize
from starloom.sources.feeds import read_staged
from starloom.sources.store import publish_table

FEED_FILES = Table(
    "feed_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "binary",
    },
)

RECORDS_PER_CHUNK = 1_000


def is_feed_file(feed: str) -> Column:
    return col("file_name").isin(*FEED_FILE_NAMES[feed])


def _split_records(
    text_df: DataFrame, keys: Sequence[str], has_header: Column
) -> DataFrame:
    exploded_records = posexplode(csv_text.split_records(col("text"))).alias(
        "record_no", "record"
    )
    return (
        text_df.select(*keys, has_header.alias("has_header"), exploded_records)
        .where((col("record_no") > 0) | ~col("has_header"))
        .select(
            *keys,
            "record_no",
            csv_text.strip_line_ending(col("record")).alias("record"),
        )
        .repartition(*keys, floor(col("record_no") / RECORDS_PER_CHUNK))
        .withColumn("fields", csv_text.split_fields(col("record")))
    )


def bind_fields(table: Table) -> tuple[list[Column], Column]:
    """Return columns that cast ``fields`` to the table's schema, and a bad-record flag."""
    is_bad = ~array_size("fields").eqNullSafe(len(table.columns))
    typed_columns = []
    for position, (name, dtype) in enumerate(table.types.items()):
        text = csv_text.unquote_field(get("fields", position))
        value = csv_text.cast_field(text, dtype)
        typed_columns.append(value.alias(name))
        if dtype != "string":
            is_bad |= text.isNotNull() & value.isNull()
    return typed_columns, is_bad


def parse_records(
    text_df: DataFrame, keys: Sequence[str], table: Table, has_header: Column
) -> DataFrame:
    """Parse ``text`` into one row per data record, mapping fields to ``table`` by position.

    The result includes ``keys`` and an ``is_bad`` flag, which marks a wrong field count, a stray or
    unclosed quote, or a value that fails to cast.
    """
    typed_columns, is_bad = bind_fields(table)
    return _split_records(text_df, keys, has_header).select(
        *keys, is_bad.alias("is_bad"), *typed_columns
    )


def _decode_content(files_df: DataFrame) -> DataFrame:
    """Decode ``content`` to ``text``, stripping a leading BOM even if the file is not valid UTF-8."""
    bom = csv_text.BYTE_ORDER_MARK.encode()
    start = when(startswith("content", lit(bom)), len(bom) + 1).otherwise(1)
    return files_df.withColumn(
        "text", csv_text.decode_content(substr("content", start))
    )


def parse_files(files_df: DataFrame, feed: str, key: str = "file_id") -> DataFrame:
    """Apply ``parse_records`` to the files that match one of the feed's file names."""
    return parse_records(
        _decode_content(files_df.where(is_feed_file(feed))),
        [key],
        FEEDS[feed],
        lit(True),
    )


def get_accepted_records(parsed_df: DataFrame, key: str = "file_id") -> DataFrame:
    """Return the records from files that contain no bad records.

    ``parsed_df`` is scanned twice, so materialize it first.
    """
    rejected_df = materialize(
        parsed_df.where("is_bad").select(key).distinct(), "refused"
    )
    return lookup(parsed_df, rejected_df, key, "left_anti").drop("is_bad")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Report total and bad record counts, first bad record and acceptance per known feed file."""
    feed_name = coalesce(*(when(is_feed_file(feed), feed) for feed in FEEDS))
    feed_files_df = files_df.withColumn("feed", feed_name).where(isnotnull("feed"))
    bad_record_flags = [
        when(col("feed") == feed, bind_fields(FEEDS[feed])[1]) for feed in FEEDS
    ]
    records_df = _split_records(
        _decode_content(feed_files_df), ["file_id", "feed"], lit(True)
    )
    records_df = records_df.withColumn("is_bad", coalesce(*bad_record_flags))
    counts_df = records_df.groupBy("file_id").agg(
        count("*").alias("records"),
        count_if("is_bad").alias("bad"),
        F.min(when(col("is_bad"), col("record_no")))
        .cast("bigint")
        .alias("first_bad_record"),
    )
    return feed_files_df.join(counts_df, "file_id", "left").select(
        "file_id",
        "feed",
        zeroifnull("records").alias("record_count"),
        zeroifnull("bad").alias("bad_records"),
        "first_bad_record",
        isnull("first_bad_record").alias("accepted"),
    )


def stage_files(files_df: DataFrame, feed: str, target: str | None = None) -> DataFrame:
    """Write a feed's typed staging table, skipping any file that contains a bad record."""
    parsed_df = materialize(parse_files(files_df, feed), "records")
    return publish_table(get_accepted_records(parsed_df), target, FEEDS[feed].name)


def detect_file_encodings(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Store every landed file's text as UTF-8, and report its encoding, length and digest."""
    text_df = read_staged(spark, folder, FEED_FILES).select(
        "file_id",
        "file_name",
        csv_text.detect_encoding(col("content")).alias("encoding"),
        csv_text.decode_content(col("content")).alias("text"),
    )
    non_ascii = regexp_replace("text", r"\p{ASCII}++", "")
    return publish_table(text_df, target, "file_texts").select(
        "file_id",
        "encoding",
        length("text").cast("bigint").alias("char_count"),
        length(non_ascii).cast("bigint").alias("non_ascii_count"),
        sha2("text", 256).alias("text_sha256"),
    )


def validate_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each landed file against its feed's schema and report which can be loaded."""
    return validate_files(read_staged(spark, folder, FEED_FILES))


def stage_transactions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage the landed transaction files, rounding prices to cents."""
    return stage_files(read_staged(spark, folder, FEED_FILES), "transactions", target)


def stage_customers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage the landed customer files. Flags and ages may be formatted as ``1.0`` or ``NaN``."""
    return stage_files(read_staged(spark, folder, FEED_FILES), "customers", target)


def stage_articles(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage the landed article files, whose descriptions may span several lines."""
    return stage_files(read_staged(spark, folder, FEED_FILES), "articles", target)


def stage_weather(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage the landed weather files, accepting either file name and leaving codes unchanged."""
    return stage_files(read_staged(spark, folder, FEED_FILES), "weather", target)
