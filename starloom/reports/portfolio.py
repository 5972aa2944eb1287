"""Article portfolio reports: top sellers, unsold articles and revenue distribution."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when, zeroifnull

from starloom.functions.money import to_money, rounded_quotient
from starloom.operators.ranking import (
    desc_with_tie_break,
    top_n_per_group,
    with_running_totals,
)
from starloom.reports.segments import revenue_shares, top_groups
from starloom.star import Source, open_star, revenue, units


def portfolio_leaders(spark: SparkSession, source: Source, n: int = 20) -> DataFrame:
    """Return the top ``n`` product groups by revenue, with their share of total revenue."""
    totals = open_star(spark, source).totals("product_group_name")
    return revenue_shares(totals, "product_group_name").limit(n)


def high_volume_low_price(
    spark: SparkSession, source: Source, min_units: int = 100_000
) -> DataFrame:
    """Return product groups that sold more than ``min_units``, by ascending average price."""
    totals = open_star(spark, source).totals("product_group_name")
    high_volume = totals.where(col("units") > min_units).select(
        "product_group_name",
        col("units").alias("units_sold"),
        "revenue",
        rounded_quotient("revenue", "units").alias("avg_price"),
    )
    return high_volume.orderBy(
        "avg_price", *desc_with_tie_break("revenue", "product_group_name")
    )


def top_groups_by_region(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """Return the top ``n`` product groups by revenue in each region."""
    totals = open_star(spark, source).regional_totals("product_group_name")
    return top_groups(totals, "region_name", n)


def top_articles_per_region_week(
    spark: SparkSession, source: Source, n: int = 10
) -> DataFrame:
    """Return the top ``n`` articles by revenue for each region and ISO week."""
    group_cols = ["region_name", "week_of_year"]
    totals = open_star(spark, source).regional_totals("week_of_year", "article_id")
    top_articles = top_n_per_group(
        totals, group_cols, desc_with_tie_break("revenue", "article_id"), n
    )
    return top_articles.select(*group_cols, "place", "article_id", "units", "revenue")


def article_abc_classes(
    spark: SparkSession, source: Source, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank sold articles by revenue and assign ABC classes by cumulative revenue share.

    An article is class A if higher-ranked articles account for less than ``a_pct`` percent of
    revenue, class B if they account for less than ``b_pct`` percent, and class C otherwise.
    """
    articles = open_star(spark, source).aggregate(["article_id"], revenue())
    measures = {"articles": lit(1), "revenue": col("revenue")}
    ranked = with_running_totals(
        articles, desc_with_tie_break("revenue", "article_id"), measures
    )
    preceding = to_money("revenue_before")
    total = to_money("revenue_total")
    abc_class = when(preceding * 100 < total * a_pct, "A").when(
        preceding * 100 < total * b_pct, "B"
    )
    return ranked.select(
        "article_id",
        "revenue",
        (col("articles_before") + 1).alias("place"),
        to_money(preceding + col("revenue")).alias("cumulative_revenue"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def unsold_articles(
    spark: SparkSession, source: Source, since: datetime.date | None = None
) -> DataFrame:
    """Return articles that never sold or last sold before ``since`` (default: the start of Q4)."""
    star = open_star(spark, source)
    since = since or datetime.date(star.year, 10, 1)
    last_date = F.max("date").alias("last_date")
    article_totals = star.with_orphans("article_id").aggregate(
        ["article_id"], units(), revenue(), last_date
    )
    catalogue = star.articles.join(article_totals, "article_id", "left")
    never_sold = isnull("last_date")
    return catalogue.where(never_sold | (col("last_date") < since)).select(
        "article_id",
        "product_group_name",
        when(never_sold, "never_sold").otherwise("dormant").alias("status"),
        zeroifnull("units").alias("units"),
        to_money("revenue").alias("revenue"),
        "last_date",
    )
