"""Incremental loads for data that arrives after the main export.

Each job reads a folder containing both the main export and the late-arriving data, updates the
tables at ``target`` and reports the changes. Missing tables are first loaded from the main export;
a published warehouse is updated in place. All jobs are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from starloom.functions.calendar import year_start
from starloom.functions.money import money_sum
from starloom.operators.joins import lookup, union_all
from starloom.operators.keyed import aggregate_by_id_block
from starloom.plans.fact import to_sales_rows, is_well_formed, build_sales_key_source
from starloom.plans.full_load import load_warehouse
from starloom.plans.maintenance import (
    add_year,
    append_late_sales,
    insert_absent_articles,
    readmit_quarantined,
    upsert_customers,
)
from starloom.plans.summary import (
    MONTHLY_SUMMARY,
    read_monthly_summary,
    refresh_monthly_summary,
    store_monthly_summary,
)
from starloom.plans.table_loads import (
    REJECTED_TRANSACTIONS,
    load_missing_dimensions,
    write_fact,
)
from starloom.plans.warehouse import Warehouse
from starloom.reports.trends import year_over_year
from starloom.schemas import (
    ARTICLE_UPDATES,
    CUSTOMER_UPDATES,
    DEFAULT_YEAR,
    DIM_ARTICLE,
    DIM_CUSTOMER,
    FACT_SALES,
    LATE_TRANSACTIONS,
    STG_TRANSACTIONS,
    transactions_table_for_year,
)
from starloom.sources.feeds import Feeds, read_staged
from starloom.sources.store import TableStore, publish_table
from starloom.star import Star, revenue, units


def article_insert_if_absent(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Insert new articles from a later export; return the dimension with an ``inserted`` flag."""
    store = TableStore(spark, target)
    load_missing_dimensions(store, Feeds.in_folder(spark, folder), DIM_ARTICLE)
    before = store.read(DIM_ARTICLE.name).select(
        "article_id", lit(False).alias("inserted")
    )
    insert_absent_articles(store, read_staged(spark, folder, ARTICLE_UPDATES))
    return (
        store.read(DIM_ARTICLE.name)
        .join(before, "article_id", "left")
        .fillna(True, "inserted")
    )


def customer_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert customer updates and return the dimension with each row's ``outcome``."""
    store = TableStore(spark, target)
    load_missing_dimensions(store, Feeds.in_folder(spark, folder), DIM_CUSTOMER)
    row_struct = struct(*DIM_CUSTOMER.columns)
    before = store.read(DIM_CUSTOMER.name).select(
        "customer_id", row_struct.alias("before")
    )
    upsert_customers(store, read_staged(spark, folder, CUSTOMER_UPDATES))
    outcome = (
        when(isnull("before"), "inserted")
        .when(col("before") != row_struct, "updated")
        .otherwise("unchanged")
    )
    joined = store.read(DIM_CUSTOMER.name).join(before, "customer_id", "left")
    return joined.select(*DIM_CUSTOMER.columns, outcome.alias("outcome"))


def split_late_transactions(
    spark: SparkSession, folder: str, year: int
) -> tuple[DataFrame, DataFrame]:
    """Split late transactions into those posted before and after the year-end close."""
    transactions = read_staged(spark, folder, LATE_TRANSACTIONS)
    is_before_close = col("sent_at") < lit(year_start(year + 1)).cast("timestamp_ntz")
    return transactions.where(is_before_close), transactions.where(~is_before_close)


def fact_append_late_sales(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
    deliveries: list[DataFrame] | None = None,
) -> DataFrame:
    """Append late-arriving sales to the fact table and report existing and appended units per day.

    ``deliveries`` lists the batches to append. By default, the late transactions in ``folder`` are
    appended as a single batch.
    """
    feeds = Feeds.in_folder(spark, folder)
    store = TableStore(spark, target)
    with store.change():
        load_missing_dimensions(store, feeds, DIM_CUSTOMER, DIM_ARTICLE)
        if "last_fact_id" not in store.notes:
            customers = store.read(DIM_CUSTOMER.name)
            articles = store.read(DIM_ARTICLE.name)
            write_fact(store, feeds.transactions, customers, articles, year)
    is_appended = col("fact_id") > store.notes["last_fact_id"]
    for batch in deliveries or [read_staged(spark, folder, LATE_TRANSACTIONS)]:
        append_late_sales(store, batch, year)
    counts = count_if(~is_appended).alias("base"), count_if(is_appended).alias(
        "appended"
    )
    blocks = aggregate_by_id_block(
        store.read(FACT_SALES.name), "fact_id", *counts, revenue(), by=["date"]
    )
    return blocks.groupBy("date").agg(
        F.sum("base").alias("base_units"),
        F.sum("appended").alias("appended_units"),
        money_sum("revenue").alias("revenue"),
        F.sum("distinct_ids").alias("distinct_fact_ids"),
    )


def monthly_summary_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Refresh the year-end monthly summary with transactions posted after close, and return it."""
    feeds = Feeds.in_folder(spark, folder)
    store = TableStore(spark, target)
    build_star = Star.from_feeds(feeds, year).with_transactions
    before_close, after_close = (
        df.dropDuplicates(["line_id"]).select(*STG_TRANSACTIONS.columns)
        for df in split_late_transactions(spark, folder, year)
    )
    at_close = feeds.transactions.unionByName(before_close)
    if MONTHLY_SUMMARY not in store.tables:
        store_monthly_summary(store, build_star(at_close))
    refresh_monthly_summary(
        store, build_star(at_close.unionByName(after_close)), build_star(after_close)
    )
    return read_monthly_summary(store)


def _ensure_warehouse_loaded(
    spark: SparkSession, folder: str, target: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, location=target)
    if "last_fact_id" not in warehouse.notes:
        load_warehouse(Feeds.in_folder(spark, folder), warehouse)
    return warehouse


def readmit_orphans(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Append late transactions, then reprocess quarantined orphans after each dimension update.

    Returns fact and quarantine metrics for the ``loaded``, ``customers`` and ``articles`` phases.
    """
    warehouse = _ensure_warehouse_loaded(spark, folder, target)

    def compute_phase_metrics(phase: str, previous_last_id: int) -> DataFrame:
        is_readmitted = col("moved")
        sales = warehouse.read(FACT_SALES.name)
        sales = sales.withColumn("moved", col("fact_id") > previous_last_id)
        metrics = aggregate_by_id_block(
            sales, "fact_id", units(), revenue(), by=["moved"]
        ).select(
            lit(phase).alias("phase"),
            zeroifnull(F.sum("units")).alias("fact_rows"),
            zeroifnull(F.sum("distinct_ids")).alias("distinct_fact_ids"),
            money_sum("revenue").alias("revenue"),
            zeroifnull(F.sum(when(is_readmitted, col("units")))).alias(
                "readmitted_rows"
            ),
            money_sum(when(is_readmitted, col("revenue"))).alias("readmitted_revenue"),
        )
        quarantined_count = (
            warehouse.read(REJECTED_TRANSACTIONS).agg(count("*")).scalar()
        )
        return metrics.select(
            *metrics.columns[:4],
            quarantined_count.alias("quarantined_rows"),
            *metrics.columns[4:]
        )

    append_late_sales(warehouse, read_staged(spark, folder, LATE_TRANSACTIONS))
    phase_metrics = [compute_phase_metrics("loaded", warehouse.notes["last_fact_id"])]
    for phase, merge, updates_table in (
        ("customers", upsert_customers, CUSTOMER_UPDATES),
        ("articles", insert_absent_articles, ARTICLE_UPDATES),
    ):
        last_id = warehouse.notes["last_fact_id"]
        with warehouse.change():
            merge(warehouse, read_staged(spark, folder, updates_table))
            readmit_quarantined(warehouse)
        phase_metrics.append(compute_phase_metrics(phase, last_id))
    return union_all(phase_metrics)


def warehouse_add_year(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR + 1,
) -> DataFrame:
    """Load another year's export and compare it with the first year by month and group."""
    warehouse = _ensure_warehouse_loaded(spark, folder, target)
    transactions = read_staged(spark, folder, transactions_table_for_year(year))
    add_year(
        warehouse,
        Feeds.in_folder(spark, folder).replacing(transactions=transactions),
        year,
    )
    return year_over_year(warehouse.star(), warehouse.star(year))


def _flag_new_keys(
    master: DataFrame, updates: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Return the distinct keys of both tables, flagging those found only in ``updates``."""
    keys = master.select(key, lit(False).alias(flag_col)).union(
        updates.select(key, lit(True))
    )
    return keys.groupBy(key).agg(bool_and(flag_col).alias(flag_col))


def recover_orphan_sales(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Return orphans resolved by late master data, with the late dimension in ``waited_for``.

    The rows are written to ``recovered_sales`` in the fact table's format. For a published
    warehouse, ``readmit_orphans`` moves the same rows into the fact table itself.
    """
    feeds = Feeds.in_folder(spark, folder)
    customer_updates = read_staged(spark, folder, CUSTOMER_UPDATES)
    article_updates = read_staged(spark, folder, ARTICLE_UPDATES)
    customers = _flag_new_keys(
        feeds.customers, customer_updates, "customer_id", "late_customer"
    )
    articles = _flag_new_keys(
        feeds.articles, article_updates, "article_id", "late_article"
    )

    candidates = feeds.transactions.where(is_well_formed(year))
    key_source = build_sales_key_source(candidates)
    matched = lookup(candidates, customers, "customer_id", key_source=key_source)
    matched = lookup(matched, articles, "article_id", key_source=key_source)
    late_dim = (
        when(~col("late_article"), "customer")
        .when(~col("late_customer"), "article")
        .otherwise("both")
    )
    recovered = matched.where("late_customer OR late_article").withColumn(
        "waited_for", late_dim
    )
    published = publish_table(
        to_sales_rows(recovered, keep=["waited_for"]), target, "recovered_sales"
    )
    return published.withColumnRenamed("date", "t_dat").select(
        *STG_TRANSACTIONS.columns, "waited_for"
    )
