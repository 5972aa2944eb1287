"""Incremental updates to a published warehouse.

A batch can be delivered more than once, so all of these jobs are idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from starloom.concurrency import run_concurrently
from starloom.operators.constraints import check_tables, enforce_constraints
from starloom.operators.joins import prefilter_by_batch_keys, filter_new_keys
from starloom.operators.keyed import get_rows_to_insert, latest_per_key
from starloom.plans.dimensions import (
    build_dim_customer,
    has_customer_id,
    get_customers_missing_id,
)
from starloom.plans.fact import (
    build_fact_sales,
    partition_by_month,
    validate_transactions,
    split_sales_and_rejects,
)
from starloom.plans.table_loads import (
    CUSTOMER_VERSIONS,
    POSTED_LINE_IDS,
    build_date_tables,
    get_quarantine_table_name,
)
from starloom.schemas import (
    CUSTOMER_UPDATES,
    DIM_ARTICLE,
    DIM_CUSTOMER,
    FACT_SALES,
    STAR_TABLES,
    STG_TRANSACTIONS,
)
from starloom.scratch import materialize, scratch_scope
from starloom.sources.feeds import Feeds
from starloom.sources.store import TableStore
from starloom.star import get_stored_years

REJECTED_UPDATES = "rejected_customer_updates"

# Columns that order a customer's updates; the highest values identify the latest one.
_VERSION_COLUMNS = ("sent_at", "update_id")


@scratch_scope()
def insert_absent_articles(store: TableStore, export: DataFrame) -> None:
    """Insert new articles from a later export into the dimension. Existing rows are not updated."""
    with store.change():
        incoming = export.select(*DIM_ARTICLE.columns)
        new_articles = materialize(
            get_rows_to_insert(store.read(DIM_ARTICLE.name), incoming, "article_id"),
            "new",
        )
        if not new_articles.isEmpty():
            store.append(DIM_ARTICLE.name, new_articles)


@scratch_scope()
def upsert_customers(store: TableStore, updates: DataFrame) -> None:
    """Upsert the latest update for each customer, replacing the entire row.

    ``customer_versions`` tracks the update last applied to each row, so replayed and stale
    updates are ignored. Updates without a customer id are quarantined once.
    """

    def apply_newer_updates() -> None:
        latest = latest_per_key(
            updates.where(has_customer_id()), ["customer_id"], _VERSION_COLUMNS
        )
        applied = prefilter_by_batch_keys(
            store.read(CUSTOMER_VERSIONS), updates, "customer_id"
        )
        applied = applied.select(
            "customer_id", struct(*_VERSION_COLUMNS).alias("applied")
        )
        is_newer = isnull("applied") | (struct(*_VERSION_COLUMNS) > col("applied"))
        newer_updates = (
            latest.join(applied, "customer_id", "left").where(is_newer).drop("applied")
        )
        newer_updates = materialize(newer_updates, "updates")
        if not newer_updates.isEmpty():
            changes = {
                DIM_CUSTOMER.name: build_dim_customer(newer_updates),
                CUSTOMER_VERSIONS: newer_updates.select(
                    "customer_id", *_VERSION_COLUMNS
                ),
            }
            writes = [
                partial(store.upsert, *change, "customer_id")
                for change in changes.items()
            ]
            run_concurrently(store.spark, writes)

    def quarantine_invalid_updates() -> None:
        rejected = get_customers_missing_id(updates).dropDuplicates(["update_id"])
        newly_rejected = filter_new_keys(
            store.read(REJECTED_UPDATES), rejected, "update_id"
        )
        if not newly_rejected.isEmpty():
            store.append(REJECTED_UPDATES, newly_rejected)

    with store.change():
        versions = updates.select("customer_id", *_VERSION_COLUMNS)
        store.create_if_missing(CUSTOMER_VERSIONS, versions.schema.toDDL())
        store.create_if_missing(
            REJECTED_UPDATES, f"{CUSTOMER_UPDATES.ddl}, reason string"
        )
        run_concurrently(store.spark, [apply_newer_updates, quarantine_invalid_updates])


def _append_sales(store: TableStore, sales: DataFrame) -> int:
    """Append sales from ``split_sales_and_rejects`` with the next fact ids; return their count."""
    row_count = sales.count()
    if row_count:
        last_id = store.notes.get("last_fact_id", 0)
        store.append(
            FACT_SALES.name, partition_by_month(build_fact_sales(sales, last_id))
        )
        store.notes["last_fact_id"] = last_id + row_count
    return row_count


def _validate_and_split(
    store: TableStore, transactions: DataFrame, year: int
) -> tuple[DataFrame, DataFrame]:
    if year not in get_stored_years(store):
        raise ValueError(f"{store.location} does not hold the year {year}")
    customers = store.read(DIM_CUSTOMER.name)
    articles = store.read(DIM_ARTICLE.name)
    return split_sales_and_rejects(
        validate_transactions(transactions, customers, articles, year)
    )


@scratch_scope()
def append_late_sales(
    store: TableStore, lines: DataFrame, year: int | None = None
) -> None:
    """Append the year's valid sales to the fact and quarantine the rest, once per ``line_id``.

    Processed line ids are tracked separately, so the fact table is neither read nor rewritten.
    ``year`` defaults to the year of the warehouse's initial load.
    """
    with store.change():
        year = year or store.notes["year"]
        store.create_if_missing(POSTED_LINE_IDS, "line_id bigint")
        new_lines = filter_new_keys(
            store.read(POSTED_LINE_IDS), lines.dropDuplicates(["line_id"]), "line_id"
        )
        sales, rejected = _validate_and_split(
            store, materialize(new_lines, "new-lines"), year
        )
        posted_ids = sales.select("line_id").union(rejected.select("line_id"))
        if not posted_ids.isEmpty():
            rejected = rejected.select(*STG_TRANSACTIONS.columns, "reason")
            writes = [
                partial(_append_sales, store, sales),
                partial(store.append, get_quarantine_table_name(store, year), rejected),
                partial(store.append, POSTED_LINE_IDS, posted_ids),
            ]
            run_concurrently(store.spark, writes)


@scratch_scope()
def readmit_quarantined(store: TableStore) -> None:
    """Move quarantined transactions to the fact table once their customer and article exist."""
    with store.change():
        for year in get_stored_years(store):
            quarantine_table = get_quarantine_table_name(store, year)
            sales, still_rejected = _validate_and_split(
                store, store.read(quarantine_table).drop("reason"), year
            )
            if _append_sales(store, sales):
                store.replace(quarantine_table, still_rejected)


@scratch_scope()
def add_year(store: TableStore, feeds: Feeds, year: int) -> None:
    """Add a year to the date dimension and append its sales, unless it is already loaded.

    Only the transactions and weather feeds are read. Primary and foreign keys are validated
    before anything is published.
    """
    with store.change():
        if year in get_stored_years(store):
            return
        store.notes.setdefault("added_years", []).append(year)
        sales, rejected = _validate_and_split(store, feeds.transactions, year)
        additions = build_date_tables(feeds, year) | {
            get_quarantine_table_name(store, year): rejected
        }
        writes = [partial(store.append, *addition) for addition in additions.items()]
        run_concurrently(store.spark, [partial(_append_sales, store, sales), *writes])
        enforce_constraints(check_tables(STAR_TABLES, store.read))
