"""Load individual star schema tables, writing rejected feed rows to ``rejected_<feed>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, zeroifnull

from starloom.concurrency import run_concurrently
from starloom.operators.joins import ROWS_PER_SHARD
from starloom.operators.keyed import smallest_of_repeated
from starloom.plans import dimensions
from starloom.plans.fact import (
    HOT_KEYS,
    SALE_MONTH,
    build_fact_sales,
    partition_by_month,
    build_sales_key_source,
    validate_transactions,
    split_sales_and_rejects,
)
from starloom.plans.warehouse import Warehouse
from starloom.schemas import (
    DEFAULT_YEAR,
    DIM_ARTICLE,
    DIM_CUSTOMER,
    DIM_DATE,
    FACT_SALES,
    Table,
)
from starloom.scratch import scratch_scope
from starloom.sources.feeds import Feeds
from starloom.sources.store import TableStore

REJECTED_TRANSACTIONS = "rejected_transactions"
# State tables that track the incremental updates applied to a table. Reloading it resets them.
POSTED_LINE_IDS = "appended_lines"
CUSTOMER_VERSIONS = "customer_versions"


def article_tables(feeds: Feeds) -> dict[str, DataFrame]:
    articles = dimensions.build_dim_article(
        feeds.articles, smallest=smallest_of_repeated
    )
    return {
        DIM_ARTICLE.name: articles,
        "rejected_articles": dimensions.get_rejected_articles(feeds.articles),
    }


def customer_tables(feeds: Feeds) -> dict[str, DataFrame]:
    customers = dimensions.build_dim_customer(
        feeds.customers, smallest=smallest_of_repeated
    )
    return {
        DIM_CUSTOMER.name: customers,
        "rejected_customers": dimensions.get_rejected_customers(feeds.customers),
    }


def build_date_tables(feeds: Feeds, year: int) -> dict[str, DataFrame]:
    return {
        DIM_DATE.name: dimensions.build_dim_date(feeds.weather, year),
        "rejected_weather": dimensions.get_rejected_weather(feeds.weather, year),
    }


@scratch_scope()
def write_fact(
    store: TableStore,
    transactions: DataFrame,
    customers: DataFrame,
    articles: DataFrame,
    year: int,
) -> None:
    """Overwrite the fact table, restarting ids at 1, and the table of rejected transactions."""
    sales, rejected = split_sales_and_rejects(
        validate_transactions(transactions, customers, articles, year)
    )
    hot_keys = build_sales_key_source(sales).hot_keys()

    def write_metadata() -> None:
        row_count = sales.count()
        store.notes.update(year=year, added_years=[], last_fact_id=row_count)
        store.create_if_missing(HOT_KEYS, hot_keys.schema.toDDL())
        if row_count > ROWS_PER_SHARD:
            store.replace(HOT_KEYS, hot_keys)

    writes = [
        lambda: store.replace(
            FACT_SALES.name, partition_by_month(build_fact_sales(sales)), SALE_MONTH
        ),
        lambda: store.replace(REJECTED_TRANSACTIONS, rejected),
        write_metadata,
    ]
    with store.change():
        quarantine_tables = (
            get_quarantine_table_name(store, added_year)
            for added_year in store.notes.get("added_years", [])
        )
        store.drop(HOT_KEYS, POSTED_LINE_IDS, *quarantine_tables)
        run_concurrently(store.spark, writes)


def get_quarantine_table_name(store: TableStore, year: int) -> str:
    """Return the table name for a year's rejected transactions. Each added year has its own."""
    return REJECTED_TRANSACTIONS + ("" if year == store.notes["year"] else f"_{year}")


def load_missing_dimensions(store: TableStore, feeds: Feeds, *required: Table) -> None:
    """Load the required dimensions (customer or article) that are not yet in the store."""
    builders = {DIM_CUSTOMER.name: customer_tables, DIM_ARTICLE.name: article_tables}
    missing = [
        builders[table.name](feeds)
        for table in required
        if not store.is_loaded(table.name)
    ]
    store.replace_all({name: df for tables in missing for name, df in tables.items()})


def load_dim_region(
    spark: SparkSession, feeds_folder: str, target: str | None = None
) -> DataFrame:
    """Set up a warehouse and return its regions with the number of staged customers in each.

    Idempotent: existing tables and regions are not modified.
    """
    warehouse = Warehouse(spark, location=target)
    warehouse.set_up()
    customers = dimensions.build_dim_customer(
        Feeds.in_folder(spark, feeds_folder).customers
    )
    # Small enough to broadcast: one row per region id.
    customer_counts = broadcast(customers.groupBy("region_id").count())
    regions = warehouse.star().regions.join(customer_counts, "region_id", "left")
    return regions.select(
        "region_id", "region_name", zeroifnull("count").alias("customers")
    )


def load_dim_article(
    spark: SparkSession, feeds_folder: str, target: str | None = None
) -> DataFrame:
    """Load the article dimension: one row per article, with eleven of the feed's columns."""
    store = TableStore(spark, target)
    store.replace_all(article_tables(Feeds.in_folder(spark, feeds_folder)))
    return store.read(DIM_ARTICLE.name)


def load_dim_customer(
    spark: SparkSession, feeds_folder: str, target: str | None = None
) -> DataFrame:
    """Load the customer dimension: cleaned flags and ages, age ranges and regions."""
    store = TableStore(spark, target)
    with store.change():
        store.drop(CUSTOMER_VERSIONS)
        store.replace_all(customer_tables(Feeds.in_folder(spark, feeds_folder)))
    return store.read(DIM_CUSTOMER.name)


def load_dim_date(
    spark: SparkSession,
    feeds_folder: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Load the date dimension: ISO calendar fields, season and daily weather."""
    store = TableStore(spark, target)
    store.replace_all(build_date_tables(Feeds.in_folder(spark, feeds_folder), year))
    return store.read(DIM_DATE.name)


def load_fact_sales(
    spark: SparkSession,
    feeds_folder: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Load the sales fact table from transactions whose date, customer and article exist.

    Keys are validated against the target's dimensions, falling back to the feed for any not loaded.
    """
    feeds = Feeds.in_folder(spark, feeds_folder)
    store = TableStore(spark, target)
    customers, articles = (
        store.read(table.name) if store.is_loaded(table.name) else feeds.open(feed)
        for table, feed in ((DIM_CUSTOMER, "customers"), (DIM_ARTICLE, "articles"))
    )
    write_fact(store, feeds.transactions, customers, articles, year)
    return store.read(FACT_SALES.name).select(*FACT_SALES.columns)
