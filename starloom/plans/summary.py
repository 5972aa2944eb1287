"""Materialized sales summary by month, region and product group, refreshed as late sales arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from starloom.functions.packed_ids import pack_id_columns
from starloom.sources.store import TableStore
from starloom.star import Star, revenue, rollup_aggs, units

MONTHLY_SUMMARY = "monthly_summary"
_SUMMARY_GRAIN = ("month", "region_id", "product_group_name")


def _build_monthly_summary(star: Star, restated: bool) -> DataFrame:
    customer_regions = pack_id_columns(
        star.customers.select("customer_id", "region_id"), "customer_id"
    )

    def aggregate_by_customer(sales: DataFrame) -> DataFrame:
        totals = sales.groupBy("customer_id", "month", "product_group_name").agg(
            units(), revenue()
        )
        return totals.join(customer_regions, "customer_id")

    customer_totals = star.per_customer(
        ["month", "product_group_name", "price"], aggregate_by_customer
    )
    summary = customer_totals.groupBy(*_SUMMARY_GRAIN).agg(
        *rollup_aggs(), count("*").alias("buyers")
    )
    return summary.withColumn("restated", lit(restated))


def store_monthly_summary(store: TableStore, star: Star) -> None:
    with store.change():
        store.replace(
            MONTHLY_SUMMARY,
            _build_monthly_summary(star, restated=False),
            partition_by="month",
        )


def refresh_monthly_summary(store: TableStore, star: Star, late_sales: Star) -> None:
    """Recompute the months affected by ``late_sales`` from ``star``, which must include them.

    Distinct buyer counts are not additive, so those months are rebuilt in full. No others are read.
    """
    affected_months = [
        row.month for row in late_sales.sales("month").distinct().collect()
    ]
    if affected_months:
        with store.change():
            summary = _build_monthly_summary(
                star.in_months(affected_months), restated=True
            )
            store.replace_partitions(MONTHLY_SUMMARY, summary)


def read_monthly_summary(store: TableStore) -> DataFrame:
    return store.read(MONTHLY_SUMMARY).select(
        *_SUMMARY_GRAIN, "units", "revenue", "buyers", "restated"
    )
