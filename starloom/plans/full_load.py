"""Full reload of a warehouse from staged feeds, a CSV export or a ZIP archive.

A load is a single atomic commit. Readers see the old tables until the new ones are written and
validated, and a load that is interrupted or fails validation is safe to retry.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, zeroifnull

from starloom.concurrency import run_concurrently
from starloom.functions.cleaning import UNKNOWN_AGE
from starloom.operators.constraints import check_tables, enforce_constraints
from starloom.operators.joins import union_all
from starloom.plans.gate import count_feed_violations
from starloom.plans.table_loads import (
    CUSTOMER_VERSIONS,
    article_tables,
    customer_tables,
    build_date_tables,
    write_fact,
)
from starloom.plans.warehouse import CATALOG_TABLES, Warehouse
from starloom.schemas import DEFAULT_YEAR, DIM_REGION, FEEDS, STAR_TABLES
from starloom.scratch import materialize, create_scratch_folder, scratch_scope
from starloom.sources.archives import unpack_archive
from starloom.sources.csv_exports import read_csv_export
from starloom.sources.feeds import Feeds
from starloom.star import Star

LOAD_CHECKS = "load_checks"

# Metrics reported after a load, mapped to their display labels.
LOAD_METRICS = {
    "dim_article_rows": "dim_article rows",
    "dim_customer_rows": "dim_customer rows",
    "dim_date_rows": "dim_date rows",
    "fact_sales_rows": "fact_sales rows",
    "unknown_age_customers": "customers with UNKNOWN age_range",
    "null_region_customers": "customers with NULL region_id",
}


def load_warehouse(
    feeds: Feeds,
    warehouse: Warehouse,
    *,
    year: int = DEFAULT_YEAR,
    reset: bool = False,
    strict: bool = False,
    stage: bool = False,
) -> None:
    """Overwrite the contents of a warehouse, creating it if it does not exist.

    Existing regions are kept unless ``reset`` is set. Tables owned by other jobs, such as
    summaries and streams, are always kept. Rows that violate a constraint are quarantined with a
    reason, or raise ``ConstraintViolation`` if ``strict`` is set. ``stage`` first copies the
    feeds into staging tables, which can then be queried by name.
    """
    with warehouse.change():
        tables_to_drop = [
            table.name for table in CATALOG_TABLES if reset or table is not DIM_REGION
        ]
        warehouse.drop(*tables_to_drop, CUSTOMER_VERSIONS)
        warehouse.notes["year"] = year
        if stage:
            feeds = _stage_feeds(feeds, warehouse)
        if strict:
            enforce_constraints(count_feed_violations(feeds, year))

        tables = (
            customer_tables(feeds)
            | article_tables(feeds)
            | build_date_tables(feeds, year)
        )
        run_concurrently(
            warehouse.spark, [warehouse.set_up, partial(warehouse.replace_all, tables)]
        )
        star = warehouse.star()
        write_fact(warehouse, feeds.transactions, star.customers, star.articles, year)
        warehouse.replace(LOAD_CHECKS, check_tables(STAR_TABLES, warehouse.read))
        enforce_constraints(warehouse.read(LOAD_CHECKS))


def _stage_feeds(feeds: Feeds, warehouse: Warehouse) -> Feeds:
    def stage_feed(feed: str) -> None:
        warehouse.replace(FEEDS[feed].name, feeds.open(feed))

    run_concurrently(warehouse.spark, [partial(stage_feed, feed) for feed in FEEDS])
    return Feeds(lambda feed: warehouse.read(FEEDS[feed].name))


@scratch_scope()
def load_csv_export(folder: str, warehouse: Warehouse, **options) -> None:
    """Run ``load_warehouse`` on the four CSV feeds in a folder, via typed staging tables."""
    load_warehouse(
        read_csv_export(warehouse.spark, folder), warehouse, stage=True, **options
    )


@scratch_scope()
def load_archive(path: str, warehouse: Warehouse, **options) -> None:
    """Extract a ZIP archive of the four feeds and load it with ``load_csv_export``."""
    landing_folder = create_scratch_folder(warehouse.spark, "archive")
    unpack_archive(warehouse.spark, path, landing_folder)
    load_csv_export(landing_folder, warehouse, **options)


def compute_load_metrics(star: Star, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``LOAD_METRICS`` for a published star schema, overall or by ``group_cols``."""
    row_count = count("*")
    counts = [
        star.articles.groupBy(*group_cols).agg(row_count.alias("dim_article_rows")),
        star.dates.groupBy(*group_cols).agg(row_count.alias("dim_date_rows")),
        star.lines.groupBy(*group_cols).agg(row_count.alias("fact_sales_rows")),
        star.customers.groupBy(*group_cols).agg(
            row_count.alias("dim_customer_rows"),
            count_if(col("age_range") == UNKNOWN_AGE).alias("unknown_age_customers"),
            count_if(isnull("region_id")).alias("null_region_customers"),
        ),
    ]
    all_counts = union_all(counts, allow_missing_columns=True)
    return all_counts.groupBy(*group_cols).agg(
        *(zeroifnull(F.sum(m)).alias(m) for m in LOAD_METRICS)
    )


def build_load_report(star: Star) -> DataFrame:
    """Unpivot the result of ``compute_load_metrics`` into ``metric`` and ``value`` columns."""
    return (
        compute_load_metrics(star)
        .toDF(*LOAD_METRICS.values())
        .unpivot([], None, "metric", "value")
    )


def warehouse_full_load(
    spark: SparkSession,
    feeds_folder: str,
    namespace: str | None = None,
    reset: bool = False,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Publish the star schema from a folder of staged feeds and return its load metrics."""
    warehouse = Warehouse(spark, namespace)
    load_warehouse(
        Feeds.in_folder(spark, feeds_folder), warehouse, year=year, reset=reset
    )
    return build_load_report(warehouse.star())


def warehouse_publish_gate(
    spark: SparkSession,
    feeds_folder: str,
    namespace: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Count constraint violations in the feeds, and publish only if there are none."""
    feeds = Feeds.in_folder(spark, feeds_folder)
    violations = materialize(count_feed_violations(feeds, year), "breaches")
    is_valid = violations.where(col("violations") > 0).isEmpty()
    if is_valid:
        load_warehouse(feeds, Warehouse(spark, namespace), year=year)
    return violations.withColumn("published", lit(is_valid))
