"""Core sales reports: counts, pivots and revenue by region, product and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.calendar import MONTHS, SEASONS, iso_weeks_in_year, year_start
from starloom.operators.olap import pivot_sum
from starloom.operators.ranking import (
    asc_nulls_last_keys,
    desc_with_tie_break,
    top_n_per_group,
)
from starloom.star import Source, open_star


def _as_total_sales(totals: DataFrame) -> DataFrame:
    return totals.drop("units").withColumnRenamed("revenue", "total_sales")


def region_type_pivot(
    spark: SparkSession, source: Source, axis: str, headings: dict[object, str]
) -> DataFrame:
    """Return revenue by region and product type, pivoted on the star schema attribute ``axis``."""
    group_cols = ["region_name", "product_type_name"]
    totals = open_star(spark, source).regional_totals("product_type_name", axis)
    pivoted = pivot_sum(totals, group_cols, axis, headings, "revenue", "total_sales")
    return pivoted.orderBy(*asc_nulls_last_keys(*group_cols))


def season_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue by region and product type, pivoted on season."""
    column_names = {season: f"{season.lower()}_sales" for season in SEASONS}
    return region_type_pivot(spark, source, "season", column_names)


def month_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue by region and product type, pivoted on month."""
    column_names = {month: f"sales_{month:02d}" for month in MONTHS}
    return region_type_pivot(spark, source, "month", column_names)


def week_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue by region and product type, pivoted on ISO week."""
    star = open_star(spark, source)
    column_names = {week: f"sales_w{week:02d}" for week in iso_weeks_in_year(star.year)}
    return region_type_pivot(spark, star, "week_of_year", column_names)


def purchasing_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact number of customers with at least one purchase."""
    return open_star(spark, source).total_buyers().toDF("customers_with_purchase")


def units_sold(
    spark: SparkSession, source: Source, year: int | None = None
) -> DataFrame:
    """Return the number of units sold in ``year``, which defaults to the star schema's year."""
    star = open_star(spark, source, year)
    year = year or star.year
    sales = star.between(year_start(year), year_start(year + 1))
    return sales.total_units().toDF(f"articles_sold_units_{year}")


def sales_by_appearance(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue by the articles' graphical appearance, highest first."""
    totals = _as_total_sales(
        open_star(spark, source).totals("graphical_appearance_name")
    )
    return totals.orderBy(
        *desc_with_tie_break("total_sales", "graphical_appearance_name")
    )


def sales_by_region_type_season(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue by region, product type and season (``season_pivot`` in long format)."""
    totals = open_star(spark, source).regional_totals("product_type_name", "season")
    return _as_total_sales(totals).orderBy(
        *asc_nulls_last_keys("region_name", "product_type_name", "season")
    )


def region_monthly_sales(
    spark: SparkSession, source: Source, region: str = "Stockholm"
) -> DataFrame:
    """Return one region's revenue by product category and month."""
    totals = (
        open_star(spark, source).in_region(region).totals("product_group_name", "month")
    )
    renamed = _as_total_sales(totals).withColumnRenamed(
        "product_group_name", "product_category"
    )
    return renamed.orderBy(
        "month", *desc_with_tie_break("total_sales", "product_category")
    )


def top_colour_per_season(spark: SparkSession, source: Source, n: int = 1) -> DataFrame:
    """Return the top ``n`` colour groups by revenue in each season."""
    totals = _as_total_sales(
        open_star(spark, source).totals("season", "colour_group_name")
    )
    sort_keys = desc_with_tie_break("total_sales", "colour_group_name")
    return (
        top_n_per_group(totals, ["season"], sort_keys, n)
        .drop("place")
        .orderBy("season", *sort_keys)
    )
