"""Build the four dimension tables from staged feeds and identify rejected feed rows.

``scope`` lists the columns, such as a bundle id, that split a feed into independent loads. Nearly
every job plans these dimensions, so the larger column expressions are built once and cached.
"""

import datetime
import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from starloom.functions.calendar import (
    CALENDAR_PARTS,
    dates_between,
    in_year,
    year_start,
)
from starloom.functions.cleaning import (
    age_range,
    empty_to_null,
    hex_bucket,
    lenient_int,
    clean_age,
)
from starloom.operators.keyed import (
    find_duplicate_candidates,
    smallest_per_key,
    count_surplus_rows,
)
from starloom.schemas import DIM_ARTICLE, DIM_CUSTOMER, DIM_DATE, REGIONS

Deduplicator = Callable[[DataFrame, Sequence[str]], DataFrame]


@functools.cache
def region_rows() -> Column:
    """Return a generator expression that produces the ten region rows."""
    regions = [
        struct(
            lit(key).cast("smallint").alias("region_id"), lit(name).alias("region_name")
        )
        for key, name in REGIONS.items()
    ]
    return inline(array(*regions))


def build_dim_region(spark: SparkSession) -> DataFrame:
    return spark.range(0, 1, numPartitions=1).select(region_rows())


def build_dim_article(
    articles: DataFrame,
    scope: Sequence[str] = (),
    smallest: Deduplicator = smallest_per_key,
) -> DataFrame:
    """Build the article dimension from unmodified feed values, keeping the smallest row per id."""
    valid = articles.where(isnotnull("article_id")).select(*scope, *DIM_ARTICLE.columns)
    return smallest(valid, [*scope, "article_id"])


def get_article_attributes(articles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per article with the given feed columns, even those not in the dimension."""
    valid = articles.where(isnotnull("article_id")).select("article_id", *columns)
    return smallest_per_key(valid, ["article_id"])


def product_key() -> Column:
    """Build a product key from the product code, falling back to the article id if it is null."""
    return coalesce(concat(lit("p"), "product_code"), concat(lit("a"), "article_id"))


def get_rejected_articles(articles: DataFrame) -> DataFrame:
    return articles.where(isnull("article_id")).withColumn("reason", lit("id_missing"))


@functools.cache
def has_customer_id() -> Column:
    return isnotnull("customer_id") & (col("customer_id") != "")


@functools.cache
def _cleaned_customer_values() -> tuple[Column, ...]:
    return (
        lenient_int(col("fn"), "smallint").alias("fn"),
        lenient_int(col("active"), "smallint").alias("active"),
        empty_to_null(col("club_member_status")).alias("club_member_status"),
        empty_to_null(col("fashion_news_frequency")).alias("fashion_news_frequency"),
        clean_age(col("age")).alias("age"),
        empty_to_null(col("postal_code")).alias("postal_code"),
    )


@functools.cache
def _dim_customer_columns() -> tuple[Column, ...]:
    derived = {
        "age_range": age_range(col("age")),
        "region_id": hex_bucket(col("postal_code"), len(REGIONS)),
    }
    return tuple(
        derived.get(name, col(name)).alias(name) for name in DIM_CUSTOMER.columns
    )


def build_dim_customer(
    customers: DataFrame,
    scope: Sequence[str] = (),
    smallest: Deduplicator = smallest_per_key,
) -> DataFrame:
    """Clean customers, keep the smallest cleaned row per id, and derive age range and region."""
    keys = [*scope, "customer_id"]
    cleaned = customers.where(has_customer_id()).select(
        *keys, *_cleaned_customer_values()
    )
    return smallest(cleaned, keys).select(*scope, *_dim_customer_columns())


def get_rejected_customers(customers: DataFrame) -> DataFrame:
    """Return the raw feed rows that have no id or are dropped by deduplication."""
    candidates = find_duplicate_candidates(
        customers.where(has_customer_id()), "customer_id"
    )
    raw_record = struct(*customers.columns).alias("as_sent")
    cleaned = candidates.select("customer_id", *_cleaned_customer_values(), raw_record)
    retained = smallest_per_key(cleaned, ["customer_id"]).select("as_sent.*")
    duplicates = count_surplus_rows(candidates, retained).withColumn(
        "reason", lit("id_repeated")
    )
    return duplicates.unionByName(
        get_customers_missing_id(customers).withColumn("copies", lit(1))
    )


def get_customers_missing_id(customers: DataFrame) -> DataFrame:
    return customers.where(~has_customer_id()).withColumn("reason", lit("id_missing"))


def build_date_spine(
    spark: SparkSession, start: datetime.date, stop: datetime.date
) -> DataFrame:
    """Generate one ``date`` row per day from ``start`` (inclusive) to ``stop`` (exclusive)."""
    dates = explode(dates_between(start, stop)).alias("date")
    return spark.range(0, 1, numPartitions=1).select(dates)


def build_daily_weather(
    weather: DataFrame, year: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the year's weather by day, keeping the smallest reported weather code."""
    by_day = weather.where(in_year(col("day"), year)).groupBy(
        *scope, col("day").alias("date")
    )
    return by_day.agg(F.min("weather_code").alias("weather_code"))


def add_date_attributes(
    date_spine: DataFrame, weather: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add calendar attributes and, if available, the weather code from ``build_daily_weather``."""
    date_parts = {
        name: extract(col("date")) for name, extract in CALENDAR_PARTS.items()
    }
    enriched = date_spine.withColumns(date_parts).join(
        weather, [*scope, "date"], "left"
    )
    return enriched.select(*scope, *DIM_DATE.columns)


def build_dim_date(weather: DataFrame, year: int) -> DataFrame:
    """Build the date dimension with every day of the year, regardless of weather feed coverage."""
    date_spine = build_date_spine(
        weather.sparkSession, year_start(year), year_start(year + 1)
    )
    return add_date_attributes(
        date_spine, broadcast(build_daily_weather(weather, year))
    )


def get_rejected_weather(weather: DataFrame, year: int) -> DataFrame:
    """Return the year's weather rows that are dropped when deduplicating by day."""
    observations = weather.where(in_year(col("day"), year)).select(
        "day", "weather_code"
    )
    duplicates = count_surplus_rows(observations, build_daily_weather(weather, year))
    return duplicates.withColumn("reason", lit("day_repeated"))
