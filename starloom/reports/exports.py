"""Stored outputs for reporting tools: the standard report pack and the flat sales table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starloom.concurrency import run_concurrently
from starloom.functions.money import to_money
from starloom.operators.joins import union_all
from starloom.plans.full_load import load_warehouse
from starloom.plans.warehouse import Warehouse
from starloom.reports import portfolio, sales, segments
from starloom.sources.feeds import Feeds
from starloom.sources.store import TableStore, publish_table
from starloom.star import Source, open_star

REPORT_PACK = (
    sales.season_pivot,
    sales.purchasing_customers,
    sales.units_sold,
    sales.sales_by_appearance,
    sales.sales_by_region_type_season,
    sales.region_monthly_sales,
    sales.top_colour_per_season,
    segments.revenue_share_by_age,
    segments.revenue_share_by_region,
    segments.top_groups_by_age,
    portfolio.portfolio_leaders,
    portfolio.high_volume_low_price,
    portfolio.top_groups_by_region,
)

# The pack's revenue reports all add up from these, so the fact is joined once, not once for each.
PACK_GRAINS = (
    (
        "region_id",
        "age_range",
        "product_group_name",
        "product_type_name",
        "month",
        "season",
    ),
    ("graphical_appearance_name", "colour_group_name", "season"),
)

WIDE_COLUMNS = (
    "date",
    "customer_id",
    "article_id",
    "sales_channel_id",
    "price",
    "weekday",
    "week_of_year",
    "month",
    "season",
    "weather_code",
    "age_range",
    "active",
    "club_member_status",
    "region_name",
    "product_type_name",
    "product_group_name",
    "graphical_appearance_name",
    "colour_group_name",
)


def store_report_pack(
    spark: SparkSession,
    namespace: str,
    target: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Run the standard reports on one release of the named warehouse, and store each as a table.

    Returns each stored report's row count and a control total to reconcile the reports by.
    """
    star = Warehouse(spark, namespace, location).star().summarised(*PACK_GRAINS)
    store = TableStore(spark, target)

    def run(report) -> None:
        store.replace(report.__name__, report(spark, star))

    with store.change():
        run_concurrently(spark, [partial(run, report) for report in REPORT_PACK])
    return union_all(
        [_compute_control_totals(store, report.__name__) for report in REPORT_PACK]
    )


def _compute_control_totals(store: TableStore, name: str) -> DataFrame:
    result = store.read(name)
    amounts = [
        column for column in result.columns if column in ("total_sales", "revenue")
    ]
    (controlled,) = amounts or result.columns
    return result.select(
        lit(name).alias("report"),
        count("*").alias("row_count"),
        to_money(F.sum(controlled)).alias("control_total"),
    )


def publish_report_pack(
    spark: SparkSession,
    feeds_folder: str,
    namespace: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """The nightly run: publish the star from staged feeds, then store the report pack from it."""
    warehouse = Warehouse(spark, namespace)
    load_warehouse(Feeds.in_folder(spark, feeds_folder), warehouse)
    return store_report_pack(spark, warehouse.namespace, target)


def sales_wide_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store every sale with its calendar, weather, customer and article attributes, by month."""
    wide = open_star(spark, source).sales(*WIDE_COLUMNS).hint("rebalance", "month")
    return publish_table(wide, target, "sales_wide", partition_by="month")
