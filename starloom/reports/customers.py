"""Customer-level reports: history, RFM scores, revenue concentration, cohorts and baskets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from starloom.functions.calendar import MONTHS, year_start
from starloom.functions.day_sets import (
    collect_day_bitmap,
    count_days,
    longest_gap,
    merge_day_bitmaps,
)
from starloom.functions.money import (
    MONEY,
    to_money,
    money_sum,
    percent,
    rounded_quotient,
)
from starloom.operators.joins import KeySource, lookup
from starloom.operators.olap import window_total
from starloom.operators.ranking import (
    desc_with_tie_break,
    top_n_per_group,
    with_running_totals,
)
from starloom.scratch import materialize
from starloom.star import Source, Star, open_star, revenue, rollup_aggs, units

# A basket is everything one customer buys on one day in one channel.
BASKET_KEY = ("customer_id", "date", "sales_channel_id")


def purchase_history_aggs(year: int) -> list[Column]:
    """Return aggregates for units, revenue, first and last date, and the shopping-day bitmap."""
    date_bounds = [F.min("date").alias("first_date"), F.max("date").alias("last_date")]
    return [units(), revenue(), *date_bounds, *collect_day_bitmap(col("date"), year)]


def merged_history_aggs() -> list[Column]:
    """Return aggregates that merge partial results of ``purchase_history_aggs``."""
    date_bounds = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    return [*rollup_aggs(), *date_bounds, *merge_day_bitmaps()]


def recency_frequency_spend(star: Star) -> DataFrame:
    """Return each buyer's recency in days as of next January 1, shopping-day count and revenue."""
    recency = datediff(lit(year_start(star.year + 1)), F.max("date")).alias(
        "recency_days"
    )
    day_bitmap_aggs = collect_day_bitmap(col("date"), star.year)
    buyers = star.aggregate(["customer_id"], recency, revenue(), *day_bitmap_aggs)
    return buyers.select(
        "customer_id", "recency_days", count_days().alias("shopping_days"), "revenue"
    )


def customer_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one purchase history row per customer, including customers with no purchases.

    Sales are aggregated by article, then product group, then customer, so even a heavily skewed
    customer key contributes only a few rows to the final aggregation.
    """
    star = open_star(spark, source)
    sort_key = struct(-col("revenue"), "product_group_name")
    favourite_group = F.min(when(isnotnull("product_group_name"), sort_key))[
        "product_group_name"
    ]

    def aggregate_by_customer(sales: DataFrame) -> DataFrame:
        grain = ["customer_id", "product_group_name"]
        per_article = sales.groupBy(*grain, "article_id").agg(
            *purchase_history_aggs(star.year)
        )
        per_group = per_article.groupBy(*grain).agg(
            *merged_history_aggs(), count("*").alias("articles")
        )
        return per_group.groupBy("customer_id").agg(
            *merged_history_aggs(),
            F.sum("articles").alias("articles"),
            favourite_group.alias("favourite_group"),
        )

    buyers = star.per_customer(
        ["date", "product_group_name", "article_id", "price"], aggregate_by_customer
    )
    return star.customers.join(buyers, "customer_id", "left").select(
        "customer_id",
        "age_range",
        "region_id",
        zeroifnull("units").alias("units"),
        to_money("revenue").alias("revenue"),
        zeroifnull(count_days()).alias("shopping_days"),
        zeroifnull("articles").alias("distinct_articles"),
        "first_date",
        "last_date",
        longest_gap().alias("longest_gap_days"),
        "favourite_group",
    )


def customer_rfm_scores(
    spark: SparkSession, source: Source, levels: int = 5
) -> DataFrame:
    """Score each buyer on recency, frequency and spend by the share of buyers ranked below them.

    Ranks are computed over a histogram of each metric, so ties get the same score and a value
    shared by millions of buyers takes only one row.
    """
    buyers = materialize(recency_frequency_spend(open_star(spark, source)), "buyers")
    metrics = {
        "r_score": to_money(-col("recency_days")),
        "f_score": to_money("shopping_days"),
        "m_score": to_money("revenue"),
    }
    buyer_metrics = buyers.select(
        *(metric.alias(score) for score, metric in metrics.items())
    )
    unpivoted = buyer_metrics.unpivot([], list(metrics), "score", "merit")
    histogram = unpivoted.groupBy("score", "merit").count()
    buyer_counts = {
        score: when(col("score") == score, col("count")) for score in metrics
    }
    ranked = with_running_totals(histogram, [col("score"), col("merit")], buyer_counts)

    level_exprs = [
        when(
            col("score") == score,
            expr(f"1 + {levels} * {score}_before div {score}_total"),
        )
        for score in metrics
    ]
    score_levels = ranked.select(
        "score", "merit", coalesce(*level_exprs).cast("int").alias("level")
    )
    score_levels = materialize(score_levels, "scales", partition_by=("score",))

    scored = buyers
    for score, metric in metrics.items():
        score_lookup = score_levels.where(col("score") == score).select(
            "merit", col("level").alias(score)
        )
        key_source = KeySource(buyers.select(metric.alias("merit")), "merit")
        scored = lookup(
            scored.withColumn("merit", metric),
            score_lookup,
            "merit",
            key_source=key_source,
        )
    return scored.select(*buyers.columns, *metrics)


def customer_revenue_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and cumulative share by buyer decile, where decile 1 spends the most."""
    buyers = open_star(spark, source).aggregate(["customer_id"], revenue())
    ranked = with_running_totals(
        buyers, desc_with_tie_break("revenue", "customer_id"), {"buyers": lit(1)}
    )
    decile = expr("1 + 10 * buyers_before div buyers_total").cast("int").alias("decile")
    deciles = ranked.groupBy(decile).agg(
        count("*").alias("buyers"),
        money_sum("revenue").alias("revenue"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
    )
    cumulative_revenue = F.sum("revenue").over(Window.orderBy("decile"))
    return deciles.withColumn(
        "cumulative_pct", percent(cumulative_revenue, window_total("revenue"))
    )


def top_customers_per_region(
    spark: SparkSession, source: Source, n: int = 20
) -> DataFrame:
    """Return each region's top ``n`` customers by spend, with their share of its revenue."""
    buyers = materialize(
        open_star(spark, source).regional_totals("customer_id"), "buyers"
    )
    # One row per region, so it is small enough to broadcast.
    region_totals = buyers.groupBy("region_name").agg(
        money_sum("revenue").alias("region_revenue")
    )
    top_buyers = top_n_per_group(
        buyers, ["region_name"], desc_with_tie_break("revenue", "customer_id"), n
    )
    return top_buyers.join(broadcast(region_totals), "region_name").select(
        "region_name",
        "place",
        "customer_id",
        "units",
        "revenue",
        percent("revenue", "region_revenue").alias("region_pct"),
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention through year end for cohorts defined by first purchase month."""
    # At most twelve rows per customer, so window partitions stay small.
    customer_months = open_star(spark, source).aggregate(
        ["customer_id", "month"], revenue()
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    grouped = customer_months.withColumn("cohort_month", first_month).groupBy(
        "cohort_month", "month"
    )
    monthly_totals = grouped.agg(
        struct(count("*").alias("buyers"), money_sum("revenue").alias("revenue")).alias(
            "cell"
        )
    )
    cohorts = monthly_totals.groupBy("cohort_month").agg(
        map_from_entries(collect_list(struct("month", "cell"))).alias("cells")
    )
    retention_months = sequence("cohort_month", lit(max(MONTHS)).cast("smallint"))
    cohort_size = col("cells")[col("cohort_month")]["buyers"]
    month_metrics = try_element_at("cells", col("month"))
    return cohorts.withColumn("month", explode(retention_months)).select(
        "cohort_month",
        "month",
        cohort_size.alias("cohort_size"),
        zeroifnull(month_metrics["buyers"]).alias("buyers"),
        to_money(month_metrics["revenue"]).alias("revenue"),
        percent(zeroifnull(month_metrics["buyers"]), cohort_size).alias(
            "retention_pct"
        ),
    )


def basket_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of basket sizes and values in each sales channel."""
    is_single_article = (F.min("article_id") == F.max("article_id")).alias(
        "one_article"
    )
    baskets = open_star(spark, source).aggregate(
        BASKET_KEY, units(), revenue(), is_single_article
    )
    return baskets.groupBy("sales_channel_id", col("units").alias("basket_units")).agg(
        count("*").alias("baskets"),
        money_sum("revenue").alias("revenue"),
        rounded_quotient(money_sum("revenue"), count("*"), MONEY).alias("avg_value"),
        count_if("one_article").alias("single_article_baskets"),
    )
