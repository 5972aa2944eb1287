"""Tables maintained incrementally from a stream of transactions.

Each batch job takes ``masters``, a star whose dimensions are used to validate the transactions.
Each ``stream_`` function updates the tables at ``target`` from the ``arrivals`` stream, which
defaults to the folder's staged transactions. Subsequent calls resume from the checkpoint.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starloom.concurrency import run_concurrently
from starloom.functions.day_sets import count_days
from starloom.functions.packed_ids import pack_id_columns, unpack_id_columns
from starloom.operators.joins import prefilter_by_batch_keys
from starloom.operators.ranking import desc_with_tie_break, top_n_per_group
from starloom.plans.dimensions import build_dim_region
from starloom.plans.fact import (
    SALE_MONTH,
    to_sales_rows,
    partition_by_month,
    validate_transactions,
    split_sales_and_rejects,
)
from starloom.plans.table_loads import load_missing_dimensions
from starloom.reports.customers import purchase_history_aggs, merged_history_aggs
from starloom.schemas import (
    DEFAULT_YEAR,
    DIM_ARTICLE,
    DIM_CUSTOMER,
    DIM_REGION,
    STG_TRANSACTIONS,
)
from starloom.sources.feeds import Feeds
from starloom.sources.store import TableStore
from starloom.star import Dimensions, Star, rollup_aggs
from starloom.streaming.runner import catch_up, read_staged_stream

STREAMED_SALES = "fact_sales_streamed"
STREAMED_REJECTS = "rejected_transactions_streamed"
DAILY_REVENUE = "daily_revenue"
GROUP_TOTALS = "regional_group_totals"
TOP_GROUPS = "regional_top_groups"
CUSTOMER_TOTALS = "customer_totals"


def append_sales(masters: Star, store: TableStore, batch: DataFrame) -> None:
    """Append a batch's valid sales to the streamed fact table and quarantine the rejected rows."""
    validated = validate_transactions(
        batch, masters.customers, masters.articles, masters.year
    )
    sales, rejected = split_sales_and_rejects(validated, stored=False)
    writes = [
        partial(
            store.append,
            STREAMED_SALES,
            partition_by_month(to_sales_rows(sales)),
            SALE_MONTH,
        ),
        partial(store.append, STREAMED_REJECTS, rejected),
    ]
    run_concurrently(store.spark, writes)


def _merge_totals(
    store: TableStore, name: str, totals: DataFrame, grain: Sequence[str]
) -> None:
    """Merge a batch's totals into an aggregate table that is small enough to rewrite in full."""
    store.create_if_missing(name, totals.schema.toDDL())
    store.replace(
        name, store.read(name).unionByName(totals).groupBy(*grain).agg(*rollup_aggs())
    )


def update_daily_revenue(masters: Star, store: TableStore, batch: DataFrame) -> None:
    """Merge a batch into the units and revenue per day, region and channel."""
    grain = ["date", "region_id", "sales_channel_id"]
    _merge_totals(
        store,
        DAILY_REVENUE,
        masters.with_transactions(batch).basket_totals(*grain),
        grain,
    )


def update_top_groups(
    masters: Star, store: TableStore, batch: DataFrame, n: int = 5
) -> None:
    """Recompute the top ``n`` product groups per region and month.

    Totals are retained for all groups, since any of them may enter the top ``n`` later.
    """
    totals = masters.with_transactions(batch).regional_totals(
        "month", "product_group_name"
    )
    _merge_totals(
        store, GROUP_TOTALS, totals, ["region_name", "month", "product_group_name"]
    )
    order = desc_with_tie_break("revenue", "product_group_name")
    top_groups = top_n_per_group(
        store.read(GROUP_TOTALS), ["region_name", "month"], order, n
    )
    ranking = top_groups.select(
        "region_name", "month", "place", "product_group_name", "revenue"
    )
    store.replace(TOP_GROUPS, ranking)


def update_customer_totals(masters: Star, store: TableStore, batch: DataFrame) -> None:
    """Merge a batch into the running customer totals, upserting only the affected rows."""
    key = "customer_id"
    sales = (
        masters.with_transactions(batch).with_orphans(key).sales(key, "date", "price")
    )
    valid_keys = pack_id_columns(masters.dimensions.keys(DIM_CUSTOMER), key).distinct()
    incoming = (
        pack_id_columns(sales, key)
        .groupBy(key)
        .agg(*purchase_history_aggs(masters.year))
    )
    incoming = incoming.join(valid_keys, key, "left_semi")
    store.create_if_missing(
        CUSTOMER_TOTALS, unpack_id_columns(incoming, key).schema.toDDL()
    )
    existing = pack_id_columns(
        prefilter_by_batch_keys(store.read(CUSTOMER_TOTALS), batch, key), key
    )
    combined = existing.unionByName(
        incoming.withColumn("changed", lit(True)), allowMissingColumns=True
    )
    merged = combined.groupBy(key).agg(
        *merged_history_aggs(), F.max("changed").alias("changed")
    )
    store.upsert(
        CUSTOMER_TOTALS,
        unpack_id_columns(merged.where("changed").drop("changed"), key),
        key,
    )


def read_customer_totals(store: TableStore) -> DataFrame:
    totals = store.read(CUSTOMER_TOTALS)
    days = count_days().alias("shopping_days")
    return totals.select(
        "customer_id", "units", "revenue", days, "first_date", "last_date"
    )


def get_or_load_dimensions(store: TableStore, folder: str) -> Star:
    """Load any missing dimensions from the folder and return a dimensions-only star."""
    with store.change():
        feeds = Feeds.in_folder(store.spark, folder)
        load_missing_dimensions(store, feeds, DIM_CUSTOMER, DIM_ARTICLE)
        if not store.is_loaded(DIM_REGION.name):
            store.replace(DIM_REGION.name, build_dim_region(store.spark))
    empty_sales = to_sales_rows(store.spark.read.schema(STG_TRANSACTIONS.ddl).parquet())
    return Star(
        empty_sales,
        Dimensions(store.snapshot().read),
        store.notes.get("year", DEFAULT_YEAR),
    )


def _run_sales_stream(
    spark: SparkSession,
    folder: str,
    target: str | None,
    arrivals: DataFrame | None,
    job: Callable,
    table: str,
) -> TableStore:
    store = TableStore(spark, target)
    stream = arrivals or read_staged_stream(spark, folder, STG_TRANSACTIONS)
    catch_up(stream, partial(job, get_or_load_dimensions(store, folder)), store, table)
    return store


def stream_fact_load(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Incrementally load and return the sales fact table, without surrogate keys."""
    store = _run_sales_stream(
        spark, folder, target, arrivals, append_sales, STREAMED_SALES
    )
    return store.read(STREAMED_SALES).drop(SALE_MONTH)


def stream_daily_revenue(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Update and return daily units and revenue per region and channel, including late data."""
    store = _run_sales_stream(
        spark, folder, target, arrivals, update_daily_revenue, DAILY_REVENUE
    )
    return store.read(DAILY_REVENUE)


def stream_top_groups_by_region(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Update and return the top five product groups per region and month."""
    return _run_sales_stream(
        spark, folder, target, arrivals, update_top_groups, TOP_GROUPS
    ).read(TOP_GROUPS)


def stream_customer_totals(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Update and return each buyer's units, revenue, shopping days and first/last purchase date."""
    store = _run_sales_stream(
        spark, folder, target, arrivals, update_customer_totals, CUSTOMER_TOTALS
    )
    return read_customer_totals(store)
