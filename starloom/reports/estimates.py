"""Approximate reports that use fixed-size, mergeable sketches where exact results are expensive."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from starloom.functions.calendar import dates_of_year, month_number, year_start
from starloom.reports.customers import BASKET_KEY
from starloom.sources.store import publish_table
from starloom.star import Source, open_star, revenue, units

# HyperLogLog with 2**13 registers takes at most 8 KB and has a standard error of about 1.2%.
BUYER_SKETCH_BITS = 13
# The relative rank error of a quantile within its group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Tracking this many articles bounds the error of a count by about 0.02% of the month's units.
TRACKED_ARTICLES = 10_000

BUYER_SKETCH_GRAIN = ("region_id", "product_type_name", "month")


def _buyer_sketch() -> Column:
    return hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("buyer_sketch")


def _merged_buyer_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("buyer_sketch"))


def build_cube_from_sketches(sketches: DataFrame) -> DataFrame:
    """Compute all subtotals from the stored buyer sketches without rescanning the sales."""
    cube = sketches.cube(*BUYER_SKETCH_GRAIN).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("units").alias("units"),
        _merged_buyer_estimate().alias("approx_buyers"),
    )
    return cube.select("rolled_up", *BUYER_SKETCH_GRAIN, "units", "approx_buyers")


def approx_buyers_cube(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate distinct buyers by region, product type and month, with all subtotals.

    One sketch per group at the finest grain is stored at ``target`` as ``buyer_sketches``.
    """
    sketches = open_star(spark, source).aggregate(
        BUYER_SKETCH_GRAIN, units(), _buyer_sketch()
    )
    return build_cube_from_sketches(publish_table(sketches, target, "buyer_sketches"))


def approx_rolling_buyers(
    spark: SparkSession, source: Source, days: int = 28
) -> DataFrame:
    """Return units and estimated distinct buyers over the trailing ``days``, by region and date.

    Daily sketches, rather than raw sales rows, are replicated to each window containing that day.
    """
    star = open_star(spark, source)
    daily_sketches = star.aggregate(["region_name", "date"], units(), _buyer_sketch())
    window_ends = explode(sequence("date", date_add("date", days - 1)))
    rolling_totals = (
        daily_sketches.where(isnotnull("region_name"))
        .select("region_name", window_ends.alias("date"), "units", "buyer_sketch")
        .where(col("date") < year_start(star.year + 1))
        .groupBy("region_name", "date")
        .agg(
            struct(
                F.sum("units").alias("units"), _merged_buyer_estimate().alias("buyers")
            ).alias("sum")
        )
    )
    regions = rolling_totals.groupBy("region_name").agg(
        map_from_entries(collect_list(struct("date", "sum"))).alias("windows")
    )
    window_metrics = try_element_at("windows", col("date"))
    return regions.withColumn("date", explode(dates_of_year(star.year))).select(
        "region_name",
        "date",
        zeroifnull(window_metrics["units"]).alias(f"units_{days}d"),
        zeroifnull(window_metrics["buyers"]).alias(f"approx_buyers_{days}d"),
    )


def approx_basket_quantiles(
    spark: SparkSession, source: Source, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of basket value by month and channel."""
    baskets = open_star(spark, source).aggregate(BASKET_KEY, revenue())
    quantiles = percentile_approx(
        "revenue", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return baskets.groupBy(
        month_number(col("date")).alias("month"), "sales_channel_id"
    ).agg(
        count("*").alias("baskets"),
        *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Return articles with at least ``min_share`` of a month's units, with estimated counts.

    Each task shuffles one frequent-items sketch per month instead of a count per article. The
    threshold is 90% of ``min_share``, so sketch error does not exclude a qualifying article.
    """
    share_threshold = 0.9 * min_share
    max_candidates = math.ceil(1 / (0.8 * min_share))
    max_items_tracked = max(TRACKED_ARTICLES, 40 * max_candidates)
    top_k = expr(
        f"approx_top_k(article_id, {max_candidates}, {max_items_tracked})"
    ).alias("leaders")
    monthly_top_k = open_star(spark, source).aggregate(["month"], units(), top_k)
    candidates = monthly_top_k.select(
        "month",
        inline("leaders").alias("article_id", "approx_units"),
        col("units").alias("month_units"),
    )
    return candidates.where(col("approx_units") >= col("month_units") * share_threshold)
