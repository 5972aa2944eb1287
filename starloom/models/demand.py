"""Demand models: daily baseline, short-term forecast and price elasticity."""

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    datediff,
    explode,
    isnotnull,
    lag,
    lit,
    ln,
    map_from_entries,
    median,
    struct,
    trunc,
    try_divide,
    try_element_at,
    var_pop,
    when,
    zeroifnull,
)

from starloom.functions.calendar import dates_between, iso_weekday, year_start
from starloom.functions.money import ratio
from starloom.scratch import materialize
from starloom.star import Source, open_star, revenue, units

BASELINE_EFFECTS = ("month", "weekday", "weather_code")
BASELINE_SWEEPS = 10

# Lookback window for chain-wide demand. Product group shares use exponential time decay.
LEVEL_WEEKS = 6
SHARE_HALF_LIFE_DAYS = 10

MIN_PRICE_VARIANCE = 1e-12


def calendar_weather_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Return actual and expected daily units for each product type.

    Expected units come from a multiplicative model of month, weekday and weather, estimated by
    iterative proportional fitting. Spark aggregates sales to one row per product type and day,
    then fits each type's full year in a single task.
    """
    star = open_star(spark, source)
    calendar = (
        star.dates.select("date", *BASELINE_EFFECTS).toPandas().sort_values("date")
    )
    dates = calendar["date"].to_numpy()
    effects = [
        pd.factorize(calendar[name], use_na_sentinel=False)[0]
        for name in BASELINE_EFFECTS
    ]

    def fit_baseline(sales_pdf: pd.DataFrame) -> pd.DataFrame:
        actual = (
            sales_pdf.set_index("date")["units"].reindex(dates, fill_value=0).to_numpy()
        )
        expected = np.ones(len(dates))
        for codes in effects * BASELINE_SWEEPS:
            target = np.bincount(codes, actual)
            current = np.bincount(codes, expected)
            expected *= np.divide(
                target, current, np.zeros_like(target), where=current > 0
            )[codes]
        label = sales_pdf["product_type_name"].iloc[0]
        return pd.DataFrame(
            {
                "product_type_name": label,
                "date": dates,
                "units": actual,
                "expected_units": expected,
            }
        )

    daily = star.aggregate(["product_type_name", "date"], units())
    schema = "product_type_name string, date date, units bigint, expected_units double"
    return daily.groupBy("product_type_name").applyInPandas(fit_baseline, schema)


def demand_forecast(spark: SparkSession, source: Source, days: int = 28) -> DataFrame:
    """Return forecast and actual units per region and product group for the year's last ``days``.

    Individual series are too noisy to extrapolate, so the forecast is top-down from earlier sales:
    the recent chain-wide median for the weekday (robust to campaign days), times the group's recent
    share of chain sales, times the region's long-run share of the group.
    """
    star = open_star(spark, source)
    stop = year_start(star.year + 1)
    start = stop - datetime.timedelta(days=days)
    series_keys = ["region_name", "product_group_name"]
    daily = star.aggregate([*series_keys, "date"], units()).where(
        isnotnull("region_name")
    )
    daily = materialize(daily, "daily").withColumn("age", datediff(lit(start), "date"))

    totals = (
        daily.where(col("age").between(1, 7 * LEVEL_WEEKS)).groupBy("date").sum("units")
    )
    # One row per weekday. Days without sales have no row; count / LEVEL_WEEKS adjusts for them.
    levels = totals.groupBy(iso_weekday(col("date")).alias("weekday")).agg(
        (median("sum(units)") * count("*") / LEVEL_WEEKS).alias("level")
    )

    train_units = when(col("age") > 0, col("units"))
    holdout_entry = when(col("age") <= 0, struct("date", "units"))
    history = daily.groupBy(*series_keys).agg(
        F.sum(train_units).alias("all_units"),
        F.sum(train_units * F.pow(0.5, col("age") / SHARE_HALF_LIFE_DAYS)).alias(
            "recent_units"
        ),
        map_from_entries(collect_list(holdout_entry)).alias("actuals"),
    )
    by_group = Window.partitionBy("product_group_name")
    overall = Window.partitionBy()
    group_share = ratio(
        F.sum("recent_units").over(by_group), F.sum("recent_units").over(overall)
    )
    region_share = ratio("all_units", F.sum("all_units").over(by_group))
    horizon = (
        history.where(isnotnull("all_units"))
        .withColumn("share", group_share * region_share)
        .withColumn("date", explode(dates_between(start, stop)))
        .withColumn("weekday", iso_weekday(col("date")))
    )
    return horizon.join(broadcast(levels), "weekday", "left").select(
        *series_keys,
        "date",
        zeroifnull(try_element_at("actuals", col("date"))).alias("actual_units"),
        (col("share") * zeroifnull("level")).alias("forecast_units"),
    )


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each product group's price elasticity of demand from week-on-week changes.

    An observation is an article in two consecutive weeks with paid sales. Elasticity and drift are
    the slope and intercept from regressing the log change in units on the log change in mean price.
    """
    paid = open_star(spark, source).where(col("price") > 0)
    sales = paid.sales("article_id", "product_group_name", "date", "price")
    week = trunc("date", "week").alias("week")
    weekly_sales = sales.groupBy("article_id", "product_group_name", week).agg(
        units(), revenue()
    )
    # Each window partition has at most 54 rows, one per week.
    by_article = Window.partitionBy("article_id").orderBy("week")
    mean_price = ratio("revenue", "units")
    changes = weekly_sales.select(
        "product_group_name",
        datediff("week", lag("week").over(by_article)).alias("days_apart"),
        ln(mean_price / lag(mean_price).over(by_article)).alias("x"),
        ln(col("units") / lag("units").over(by_article)).alias("y"),
    )
    variance = var_pop("x")
    slope = when(
        variance >= MIN_PRICE_VARIANCE, try_divide(covar_pop("x", "y"), variance)
    )
    observations = changes.where(col("days_apart") == 7)
    return observations.groupBy("product_group_name").agg(
        count("*").alias("observations"),
        slope.alias("elasticity"),
        (avg("y") - slope * avg("x")).alias("drift"),
    )
