"""Batch loading of ZIP bundles, each into its own star schema.

All bundles share the same few jobs, with ``bundle_id`` as part of every key. This isolates bundles
from each other while still distributing a large bundle across the cluster.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit

from starloom.concurrency import run_concurrently
from starloom.functions.calendar import dates_of_year, in_year
from starloom.operators.constraints import check_tables, enforce_constraints
from starloom.operators.joins import KeySource, lookup, union_all
from starloom.plans import dimensions
from starloom.plans.fact import (
    SALE_MONTH,
    build_fact_sales,
    partition_by_month,
    is_orphan,
    validate_transactions,
    split_sales_and_rejects,
)
from starloom.plans.full_load import compute_load_metrics
from starloom.schemas import (
    DEFAULT_YEAR,
    DIM_ARTICLE,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_REGION,
    FACT_SALES,
    FEEDS,
    STAR_TABLES,
)
from starloom.scratch import materialize, scratch_scope
from starloom.sources.archives import FEED_BUNDLES, read_members
from starloom.sources.feeds import Feeds, read_staged
from starloom.sources.landed_files import parse_records
from starloom.sources.store import TableStore
from starloom.star import Star

BUNDLE_KEY = ("bundle_id",)
BUNDLE_STATUS = "bundle_status"

# In order of precedence: a bundle gets the first status that applies.
STATUSES = ("unreadable", "missing_feed", "bad_record", "constraint", "loaded")


def _stage_feeds(members: DataFrame) -> Feeds:
    def parse_feed(feed: str) -> DataFrame:
        chunks = members.where(col("feed") == feed)
        records = parse_records(
            chunks, [*BUNDLE_KEY, "piece_no"], FEEDS[feed], col("piece_no") == 0
        )
        return materialize(records.drop("piece_no"), feed)

    staged = run_concurrently(
        members.sparkSession, [partial(parse_feed, feed) for feed in FEEDS]
    )
    return Feeds.of(**dict(zip(FEEDS, staged, strict=True)))


def _compute_bundle_statuses(
    members: DataFrame, feeds: Feeds, rejected: DataFrame, year: int
) -> DataFrame:
    def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(*BUNDLE_KEY, key).count().where(col("count") > 1)

    dfs_by_status = {
        "unreadable": [members.where(col("status") == "unreadable")],
        "missing_feed": [members.where(col("status") == "missing")],
        "bad_record": [feeds.open(feed).where("is_bad") for feed in FEEDS],
        "constraint": [
            dimensions.get_rejected_articles(feeds.articles),
            dimensions.get_customers_missing_id(feeds.customers),
            find_duplicate_keys(feeds.customers, "customer_id"),
            find_duplicate_keys(feeds.weather.where(in_year(col("day"), year)), "day"),
            rejected.where(~is_orphan()),
        ],
        "loaded": [members],
    }
    status_ranks = [
        df.select(*BUNDLE_KEY, lit(rank).alias("rank"))
        for rank, status in enumerate(STATUSES)
        for df in dfs_by_status[status]
    ]
    first_status = get(lit(list(STATUSES)), F.min("rank")).alias("status")
    return union_all(status_ranks).groupBy(*BUNDLE_KEY).agg(first_status)


@scratch_scope()
def load_bundles(
    bundles: DataFrame, store: TableStore, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Extract, stage, transform, validate and publish each bundle; return its status and counts.

    Writes ``bundle_status`` and the five star schema tables with a leading ``bundle_id`` column. An
    invalid bundle is rejected entirely: none of its rows are loaded and its counts are null.
    """
    members = materialize(read_members(bundles), "members", partition_by=("feed",))
    feeds = _stage_feeds(members)
    customers = feeds.customers
    articles = feeds.articles
    validated = validate_transactions(
        feeds.transactions, customers, articles, year, BUNDLE_KEY
    )
    sales, rejected = split_sales_and_rejects(validated)

    with store.change():
        store.notes["year"] = year
        store.replace(
            BUNDLE_STATUS, _compute_bundle_statuses(members, feeds, rejected, year)
        )
        loaded = (
            store.read(BUNDLE_STATUS)
            .where(col("status") == "loaded")
            .select(*BUNDLE_KEY)
        )
        keep_loaded = partial(lookup, table=loaded, keys=BUNDLE_KEY, how="left_semi")
        date_spine = loaded.withColumn("date", explode(dates_of_year(year)))
        weather = dimensions.build_daily_weather(feeds.weather, year, BUNDLE_KEY)
        store.replace_all(
            {
                DIM_REGION.name: loaded.select(*BUNDLE_KEY, dimensions.region_rows()),
                DIM_DATE.name: dimensions.add_date_attributes(
                    date_spine, weather, BUNDLE_KEY
                ),
                DIM_CUSTOMER.name: keep_loaded(
                    dimensions.build_dim_customer(customers, BUNDLE_KEY)
                ),
                DIM_ARTICLE.name: keep_loaded(
                    dimensions.build_dim_article(articles, BUNDLE_KEY)
                ),
            }
        )
        fact = build_fact_sales(sales, scope=BUNDLE_KEY)
        fact = keep_loaded(fact, key_source=KeySource(sales, *BUNDLE_KEY))
        store.replace(FACT_SALES.name, partition_by_month(fact), SALE_MONTH)
        enforce_constraints(check_tables(STAR_TABLES, store.read, BUNDLE_KEY))

    metrics = compute_load_metrics(Star.from_store(store), BUNDLE_KEY)
    return store.read(BUNDLE_STATUS).join(metrics, list(BUNDLE_KEY), "left")


def bundle_etl_run(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Run the full load for every archive in the ``feed_bundles`` table under ``folder``."""
    return load_bundles(
        read_staged(spark, folder, FEED_BUNDLES), TableStore(spark, target), year
    )
