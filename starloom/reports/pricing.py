"""Pricing reports: selling price percentiles, markdowns and underpriced high-volume articles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from starloom.functions.money import money_sum, rounded_quotient
from starloom.operators.joins import lookup
from starloom.scratch import materialize
from starloom.star import Source, open_star, units


def price_percentiles(
    spark: SparkSession, source: Source, percentiles: tuple[int, ...] = (25, 50, 75, 95)
) -> DataFrame:
    """Return exact nearest-rank percentiles of selling price by product type and channel.

    They are computed from a histogram, so the cost per group scales with distinct prices, not sales.
    """
    group_cols = ["product_type_name", "sales_channel_id"]
    histogram = open_star(spark, source).aggregate([*group_cols, "price"], units())
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "units_up_to": F.sum("units").over(group_window.orderBy("price")),
            "group_units": F.sum("units").over(group_window),
        }
    )
    reaches_percentile = {
        p: col("units_up_to") * 100 >= col("group_units") * p for p in percentiles
    }
    return cumulative.groupBy(*group_cols).agg(
        F.sum("units").alias("units"),
        F.min("price").alias("min_price"),
        *(
            F.min(when(reaches_percentile[p], col("price"))).alias(f"p{p}")
            for p in percentiles
        ),
        F.max("price").alias("max_price"),
    )


def markdown_depth(spark: SparkSession, source: Source) -> DataFrame:
    """Return units sold below the regular price and markdown amounts by product group and month.

    An article's regular price is its most frequent price in the year, with ties going to the highest.
    """
    grain = ["article_id", "product_group_name", "price", "month"]
    # Pre-aggregate so the per-article window runs over price points rather than individual sales.
    histogram = (
        open_star(spark, source).aggregate(grain, units()).repartition("article_id")
    )
    price_frequency = F.sum("units").over(Window.partitionBy("article_id", "price"))
    price_mode = F.max(struct("times_paid", "price")).over(
        Window.partitionBy("article_id")
    )
    with_markdown = histogram.withColumn("times_paid", price_frequency).withColumn(
        "markdown", price_mode["price"] - col("price")
    )
    marked_down_units = when(col("markdown") > 0, col("units")).otherwise(0)
    return with_markdown.groupBy("product_group_name", "month").agg(
        F.sum("units").alias("units"),
        money_sum(col("price") * col("units")).alias("revenue"),
        F.sum(marked_down_units).alias("marked_down_units"),
        money_sum(col("markdown") * marked_down_units).alias("markdown_amount"),
    )


def underpriced_volume_articles(spark: SparkSession, source: Source) -> DataFrame:
    """Return articles with above-average units and below-average price for their product group."""
    totals = open_star(spark, source).totals("article_id", "product_group_name")
    # Wrap the join key in a struct to make the join null-safe for missing product groups.
    articles = materialize(totals, "articles").withColumn(
        "group", struct("product_group_name")
    )
    group_totals = articles.groupBy("group").agg(
        count("*").alias("group_articles"),
        F.sum("units").alias("group_units"),
        money_sum("revenue").alias("group_revenue"),
    )
    # Compare means by cross-multiplying to avoid rounding.
    article_units = col("units").cast("decimal(19,0)")
    group_units = col("group_units")
    is_high_volume = article_units * col("group_articles") > group_units
    is_low_price = col("revenue") * group_units < col("group_revenue") * article_units
    joined = lookup(articles, materialize(group_totals, "groups"), "group")
    return joined.where(is_high_volume & is_low_price).select(
        "article_id",
        "product_group_name",
        col("units").alias("units_sold"),
        "revenue",
        rounded_quotient("revenue", "units").alias("avg_price"),
        rounded_quotient("group_revenue", "group_units").alias("group_avg_price"),
    )
