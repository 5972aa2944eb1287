"""Sales trends by day, weekday, month and weather."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    get,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from starloom.functions.calendar import MONTHS, days_in_year
from starloom.functions.money import MONEY, to_money, money_sum, ratio, rounded_quotient
from starloom.operators.olap import percent_of_total, window_total
from starloom.star import Source, Star, open_star, rollup_aggs


def daily_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return weather, sales, and rolling 7-day and year-to-date revenue for every calendar day."""
    star = open_star(spark, source)
    customer_days = star.totals("date", "customer_id")
    daily_totals = customer_days.groupBy("date").agg(
        *rollup_aggs(), count("*").alias("buyers")
    )
    # An unpartitioned window is safe here: the date dimension has only one row per day.
    date_window = Window.orderBy("date")
    return star.dates.join(broadcast(daily_totals), "date", "left").select(
        "date",
        "weekday",
        "weather_code",
        zeroifnull("units").alias("units"),
        to_money("revenue").alias("revenue"),
        zeroifnull("buyers").alias("buyers"),
        to_money(F.sum("revenue").over(date_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        to_money(F.sum("revenue").over(date_window)).alias("revenue_to_date"),
    )


def weekday_channel_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales by channel and weekday, with each weekday's share of channel revenue."""
    totals = open_star(spark, source).totals("sales_channel_id", "weekday")
    return totals.withColumns(
        {
            "avg_price": rounded_quotient("revenue", "units"),
            "revenue_pct": percent_of_total("revenue", "sales_channel_id"),
        }
    )


def monthly_growth_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product type's revenue and month-over-month growth for all twelve months."""
    totals = open_star(spark, source).totals("product_type_name", "month")
    monthly_aggs = [
        money_sum(when(col("month") == month, col("revenue"))) for month in MONTHS
    ]
    series = totals.groupBy("product_type_name").agg(
        array(*monthly_aggs).alias("months")
    )
    previous_revenue = get("months", col("position") - 1)
    return series.select("*", posexplode("months").alias("position", "revenue")).select(
        "product_type_name",
        (col("position") + 1).cast("smallint").alias("month"),
        "revenue",
        (col("revenue") - previous_revenue).cast(MONEY).alias("revenue_change"),
        ratio("revenue", previous_revenue).alias("growth_ratio"),
    )


def weather_lift_by_group(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product group's units per day by weather code, relative to its daily average."""
    star = open_star(spark, source)
    totals = star.totals("product_group_name", "weather_code")
    # At most one row per day of the year, so it is small enough to broadcast.
    day_counts = star.dates.groupBy(col("weather_code").alias("code")).agg(
        count("*").cast("int").alias("day_count")
    )
    joined = totals.join(
        broadcast(day_counts), col("weather_code").eqNullSafe(col("code"))
    )
    avg_daily_units = window_total("units", "product_group_name") / days_in_year(
        star.year
    )
    return joined.select(
        "product_group_name",
        "weather_code",
        "day_count",
        "units",
        "revenue",
        ratio(ratio("units", "day_count"), avg_daily_units).alias("lift"),
    )


def year_over_year(prior: Star, current: Star) -> DataFrame:
    """Compare two years' units and revenue by month and product group, with revenue growth."""
    group_cols = ("month", "product_group_name")
    years = (prior.year, current.year)
    prior_df, current_df = (
        s.totals(*group_cols).withColumn("year", lit(s.year)) for s in (prior, current)
    )

    def select_year_measure(year: int, measure: str) -> Column:
        return when(col("year") == year, col(measure)).otherwise(0)

    unit_aggs = [
        F.sum(select_year_measure(year, "units")).alias(f"units_{year}")
        for year in years
    ]
    revenue_aggs = [
        money_sum(select_year_measure(year, "revenue")).alias(f"revenue_{year}")
        for year in years
    ]
    growth = ratio(f"revenue_{current.year}", f"revenue_{prior.year}")
    totals = (
        prior_df.unionByName(current_df)
        .groupBy(*group_cols)
        .agg(*unit_aggs, *revenue_aggs)
    )
    return totals.withColumn("growth_ratio", growth)
