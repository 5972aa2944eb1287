"""Reports on data excluded from the star schema or its analyses, and the revenue affected."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    isnotnull,
    isnull,
    lit,
    row_number,
    trunc,
    when,
    zeroifnull,
)

from starloom.functions.calendar import in_year
from starloom.functions.money import money_sum
from starloom.operators.joins import union_all
from starloom.plans.dimensions import has_customer_id
from starloom.plans.fact import is_orphan, validate_transactions
from starloom.schemas import DEFAULT_YEAR
from starloom.sources.feeds import Feeds
from starloom.sources.store import publish_table
from starloom.star import Source, open_star


def _validate_feed_transactions(feeds: Feeds, year: int) -> DataFrame:
    return validate_transactions(
        feeds.transactions, feeds.customers, feeds.articles, year
    )


def rejected_transactions(
    spark: SparkSession,
    feeds_folder: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Quarantine each transaction excluded from the fact table, with its first rejection reason."""
    rejected = _validate_feed_transactions(
        Feeds.in_folder(spark, feeds_folder), year
    ).where(isnotnull("reason"))
    return publish_table(rejected, target, "rejected_transactions")


def load_reconciliation(
    spark: SparkSession, feeds_folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Reconcile staged transactions by month as loaded, orphaned or rejected for invalid values."""
    validated = _validate_feed_transactions(Feeds.in_folder(spark, feeds_folder), year)
    is_loaded = isnull("reason")
    return validated.groupBy(trunc("t_dat", "month").alias("month_start")).agg(
        count("*").alias("staged_rows"),
        count_if(is_loaded).alias("loaded_rows"),
        count_if(is_orphan()).alias("orphan_rows"),
        count_if(~is_orphan()).alias("refused_rows"),
        money_sum("price").alias("staged_amount"),
        money_sum(when(is_loaded, col("price"))).alias("loaded_amount"),
    )


def orphan_key_report(
    spark: SparkSession, feeds_folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report the date, customer and article keys in transactions that have no dimension row.

    Transactions are aggregated by key before each join, so hot keys cannot skew it.
    """
    feeds = Feeds.in_folder(spark, feeds_folder)
    impact_aggs = {
        "row_count": count("*"),
        "amount": money_sum("price"),
        "first_date": F.min("t_dat"),
        "last_date": F.max("t_dat"),
    }

    def aggregate_by(key: str) -> DataFrame:
        measures = [agg.alias(name) for name, agg in impact_aggs.items()]
        totals = feeds.transactions.groupBy(key).agg(*measures)
        return totals.withColumn("key_value", col(key).cast("string"))

    def find_orphan_keys(master_df: DataFrame, key: str) -> DataFrame:
        return aggregate_by(key).join(
            master_df.select(key).distinct(), key, "left_anti"
        )

    orphans = {
        "date": aggregate_by("t_dat").where(
            isnull("t_dat") | ~in_year(col("t_dat"), year)
        ),
        "customer": find_orphan_keys(
            feeds.customers.where(has_customer_id()), "customer_id"
        ),
        "article": find_orphan_keys(feeds.articles, "article_id"),
    }
    return union_all(
        [
            keys.select(lit(dimension).alias("dimension"), "key_value", *impact_aggs)
            for dimension, keys in orphans.items()
        ]
    )


def weather_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Report date ranges with no weather code, and the sales they exclude from weather analysis."""
    star = open_star(spark, source)
    # Both sides of the join have at most one row per day of the year. Gaps and islands: the date
    # minus its row number is constant across consecutive days.
    gap_id = date_sub("date", row_number().over(Window.orderBy("date")))
    gap_days = star.dates.where(isnull("weather_code")).select(
        "date", gap_id.alias("run")
    )
    daily_totals = gap_days.join(broadcast(star.totals("date")), "date", "left")
    gaps = daily_totals.groupBy("run").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        count("*").cast("int").alias("day_count"),
        zeroifnull(F.sum("units")).alias("units"),
        money_sum("revenue").alias("revenue"),
    )
    return gaps.drop("run")
