"""Customer segmentation: revenue and product preferences by age range, region and membership."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, zeroifnull

from starloom.functions.money import money_sum, percent, ratio
from starloom.operators.olap import percent_of_total, window_total
from starloom.operators.ranking import desc_with_tie_break, top_n_per_group
from starloom.star import Source, open_star, revenue


def revenue_shares(totals: DataFrame, group_col: str) -> DataFrame:
    """Return each group's revenue and its percentage of total revenue, highest first."""
    shares = totals.select(
        group_col, "revenue", percent_of_total("revenue").alias("revenue_pct")
    )
    return shares.orderBy(*desc_with_tie_break("revenue", group_col))


def top_groups(totals: DataFrame, segment_col: str, n: int) -> DataFrame:
    """Return the top ``n`` product groups by revenue in each segment."""
    sort_keys = desc_with_tie_break("revenue", "product_group_name")
    top_n = top_n_per_group(totals, [segment_col], sort_keys, n)
    return top_n.select(segment_col, "product_group_name", "revenue").orderBy(
        segment_col, *sort_keys
    )


def revenue_share_by_age(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue share by age range, including the unknown range."""
    return revenue_shares(open_star(spark, source).totals("age_range"), "age_range")


def revenue_share_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue share by region, excluding sales with no region from the total."""
    return revenue_shares(open_star(spark, source).regional_totals(), "region_name")


def top_groups_by_age(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """Return the top ``n`` product groups by revenue in each age range."""
    totals = open_star(spark, source).totals("age_range", "product_group_name")
    return top_groups(totals, "age_range", n)


def revenue_share_by_membership(spark: SparkSession, source: Source) -> DataFrame:
    """Return buyer counts and revenue by active flag, club status and newsletter frequency."""
    membership_cols = ["active", "club_member_status", "fashion_news_frequency"]
    buyers = open_star(spark, source).totals("customer_id", *membership_cols)
    segment_totals = buyers.groupBy(*membership_cols).agg(
        count("*").alias("buyers"), money_sum("revenue").alias("revenue")
    )
    return segment_totals.withColumn("revenue_pct", percent_of_total("revenue"))


def age_group_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product group's revenue share per age range, relative to its overall share.

    An affinity of 1 means no preference.
    """
    totals = (
        open_star(spark, source).totals("age_range", "product_group_name").drop("units")
    )
    segment_share = ratio("revenue", window_total("revenue", "age_range"))
    overall_share = ratio(
        window_total("revenue", "product_group_name"), window_total("revenue")
    )
    return totals.withColumns(
        {
            "segment_share": segment_share,
            "affinity": ratio(segment_share, overall_share),
        }
    )


def buyer_penetration(spark: SparkSession, source: Source) -> DataFrame:
    """Return buyer penetration and multi-channel buyer counts by region and age range."""
    star = open_star(spark, source)
    is_multi_channel = F.min("sales_channel_id") != F.max("sales_channel_id")
    customer_totals = star.with_orphans("customer_id").aggregate(
        ["customer_id"], revenue(), is_multi_channel.alias("multi_channel")
    )
    customers = star.customers.join(customer_totals, "customer_id", "left")
    return customers.groupBy("region_id", "age_range").agg(
        count("*").alias("customers"),
        count("multi_channel").alias("buyers"),
        count_if("multi_channel").alias("multi_channel_buyers"),
        percent(count("multi_channel"), count("*")).alias("buyer_pct"),
        money_sum("revenue").alias("revenue"),
    )


def customer_base(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer counts (including non-buyers), units and revenue by region and age range."""
    star = open_star(spark, source)
    customer_totals = star.with_orphans("customer_id").totals("customer_id")
    customers = star.customers.join(customer_totals, "customer_id", "left")
    return customers.groupBy("region_id", "age_range").agg(
        count("*").alias("customers"),
        zeroifnull(F.sum("units")).alias("units"),
        money_sum("revenue").alias("revenue"),
    )
