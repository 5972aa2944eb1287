"""Ingestion of streams that contain duplicates: posted lines, customer updates and landed files.

Each ``stream_`` function updates the tables at ``target`` from the ``arrivals`` stream, which
defaults to the folder's staged table. Subsequent calls resume from the checkpoint.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnull,
    lit,
    sha2,
    when,
    zeroifnull,
)

from starloom.concurrency import run_concurrently
from starloom.functions.money import to_money, money_sum
from starloom.operators.joins import filter_new_keys
from starloom.plans.maintenance import upsert_customers
from starloom.plans.table_loads import CUSTOMER_VERSIONS, load_missing_dimensions
from starloom.schemas import CUSTOMER_UPDATES, DIM_CUSTOMER, LATE_TRANSACTIONS
from starloom.scratch import materialize
from starloom.sources.feeds import Feeds
from starloom.sources.landed_files import (
    FEED_FILES,
    get_accepted_records,
    is_feed_file,
    parse_files,
)
from starloom.sources.store import TableStore
from starloom.streaming.runner import catch_up, read_staged_stream

POSTED_LINES = "posted_lines"
FILE_ARRIVALS = "file_arrivals"
STAGED_RECORDS = "stg_transactions_streamed"
REFUSED_FILES = "refused_files"

# A line is on time if it is sent within this many days of the purchase.
GRACE_DAYS = 7


def store_new_lines(store: TableStore, batch: DataFrame) -> None:
    """Deduplicate a batch on ``line_id`` and append the lines that are not already stored.

    Replayed lines are exact copies, so only stored lines in the batch's ``sent_at`` range are read.
    """
    store.create_if_missing(POSTED_LINES, LATE_TRANSACTIONS.ddl)
    bounds = batch.select(
        F.min("sent_at").cast("string"), F.max("sent_at").cast("string")
    ).first()
    min_sent_at, max_sent_at = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    existing = store.read(POSTED_LINES).where(
        col("sent_at").between(min_sent_at, max_sent_at)
    )
    new_lines = filter_new_keys(existing, batch.dropDuplicates(["line_id"]), "line_id")
    store.append(POSTED_LINES, new_lines.sortWithinPartitions("sent_at"))


def classify_timeliness() -> Column:
    delay_days = datediff(col("sent_at").cast("date"), "t_dat")
    return (
        when(delay_days.isNull(), "undated")
        .when(delay_days < 0, "early")
        .when(delay_days <= GRACE_DAYS, "on_time")
        .otherwise("late")
    )


def stream_late_sales_once(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Store each posted line exactly once and return totals by sent date and timeliness."""
    store = TableStore(spark, target)
    stream = arrivals or read_staged_stream(spark, folder, LATE_TRANSACTIONS)
    catch_up(stream, store_new_lines, store, POSTED_LINES)
    sent_date = col("sent_at").cast("date").alias("sent_date")
    grouped = store.read(POSTED_LINES).groupBy(
        sent_date, classify_timeliness().alias("timeliness")
    )
    return grouped.agg(
        count("*").alias("line_count"), money_sum("price").alias("amount")
    )


def stream_customer_upsert(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Upsert streamed updates and return the customer dimension with each row's last update id."""
    store = TableStore(spark, target)
    load_missing_dimensions(store, Feeds.in_folder(spark, folder), DIM_CUSTOMER)
    stream = arrivals or read_staged_stream(spark, folder, CUSTOMER_UPDATES)
    catch_up(stream, upsert_customers, store, CUSTOMER_VERSIONS)
    versions = store.read(CUSTOMER_VERSIONS).select(
        "customer_id", col("update_id").alias("last_update_id")
    )
    return store.read(DIM_CUSTOMER.name).join(versions, "customer_id", "left")


def stage_new_files(store: TableStore, batch: DataFrame) -> None:
    """Log a batch's transaction files, deduplicate by content hash, and stage or reject new ones."""
    hash_col = "content_sha256"
    files = batch.where(is_feed_file("transactions")).withColumn(
        hash_col, sha2("content", 256)
    )
    arrivals = files.select(hash_col, "file_id", "received_at")
    store.create_if_missing(FILE_ARRIVALS, arrivals.schema.toDDL())
    new_files = filter_new_keys(
        store.read(FILE_ARRIVALS), files.dropDuplicates([hash_col]), hash_col
    )
    new_files = materialize(new_files, "files")
    parsed = materialize(parse_files(new_files, "transactions", hash_col), "records")
    malformed = parsed.where("is_bad").select(hash_col).distinct()
    appends = {
        FILE_ARRIVALS: arrivals,
        STAGED_RECORDS: get_accepted_records(parsed, hash_col),
        REFUSED_FILES: new_files.join(malformed, hash_col, "left_semi"),
    }
    run_concurrently(
        store.spark, [partial(store.append, *args) for args in appends.items()]
    )


def stream_file_intake(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Stage transaction files as they land and return an ingestion summary per content hash."""
    store = TableStore(spark, target)
    stream = arrivals or read_staged_stream(spark, folder, FEED_FILES)
    catch_up(stream, stage_new_files, store, FILE_ARRIVALS)
    hash_col = "content_sha256"
    arrival_log = store.read(FILE_ARRIVALS)
    records = store.read(STAGED_RECORDS)
    deliveries = arrival_log.groupBy(hash_col).agg(
        count("*").alias("arrivals"), F.min("file_id").alias("min_file_id")
    )
    staged_totals = records.groupBy(hash_col).agg(
        count("*").alias("rows"), money_sum("price").alias("amount")
    )
    rejected = store.read(REFUSED_FILES).select(hash_col, lit(True).alias("refused"))
    summary = deliveries.join(staged_totals, hash_col, "left").join(
        rejected, hash_col, "left"
    )
    return summary.select(
        *deliveries.columns,
        isnull("refused").alias("accepted"),
        zeroifnull("rows").alias("staged_rows"),
        to_money("amount").alias("amount"),
    )
