"""Data quality checks on the source feeds: column profiles, duplicate keys and label conflicts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    inline,
    isnotnull,
    length,
    lit,
    row_number,
    struct,
    when,
)

from starloom.operators.joins import union_all
from starloom.plans.dimensions import build_dim_article
from starloom.schemas import FEEDS
from starloom.sources.feeds import Feeds

MASTER_KEYS = {"customers": "customer_id", "articles": "article_id", "weather": "day"}

# Maps each taxonomy label column to the code column that should determine it.
LABEL_CODES = {
    "product_type_name": "product_type_no",
    "product_group_name": "product_type_no",
    "graphical_appearance_name": "graphical_appearance_no",
    "colour_group_name": "colour_group_code",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts for each column.

    String columns also get an empty count and a maximum length. All metrics are derived from
    value counts, computed in a single pass using each column's native type.
    """
    columns = df.columns
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    grouping_col_name = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        grouping_col_name.alias("column_name"), count("*").alias("times")
    )
    value_stats = value_counts.select(
        "column_name",
        "times",
        coalesce(*(when(isnotnull(name), True) for name in columns), lit(False)).alias(
            "set"
        ),
        coalesce(*map(length, string_cols), lit(None).cast("int")).alias("length"),
    )
    # Zero-count placeholder rows keep every column in the result even if the table is empty.
    placeholders = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(columns)).alias("column_name"), lit(0).alias("times")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("times")).otherwise(0))

    is_string = col("column_name").isin(string_cols)
    return (
        value_stats.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("times").alias("row_count"),
            count_rows_where(~col("set")).alias("null_count"),
            count_if("set").alias("distinct_count"),
            when(is_string, count_rows_where(col("length") == 0)).alias("empty_count"),
            F.max("length").alias("max_length"),
        )
    )


def feed_profile(spark: SparkSession, feeds_folder: str) -> DataFrame:
    """Profile every column of the four staged feeds, for review before a load."""
    feeds = Feeds.in_folder(spark, feeds_folder)
    profiles = [
        profile_columns(feeds.open(feed)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for feed, table in FEEDS.items()
    ]
    return union_all(profiles)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their row count and number of distinct rows (``versions``)."""
    versions = df.where(isnotnull(key)).groupBy(*df.columns).count()
    key_counts = versions.groupBy(col(key).cast("string").alias("key_value")).agg(
        F.sum("count").alias("row_count"), count("*").alias("versions")
    )
    return key_counts.where(col("row_count") > 1)


def repeated_key_report(spark: SparkSession, feeds_folder: str) -> DataFrame:
    """Report duplicate customer ids, article ids and weather dates."""
    feeds = Feeds.in_folder(spark, feeds_folder)
    reports = [
        find_duplicate_keys(feeds.open(feed), key).select(lit(feed).alias("feed"), "*")
        for feed, key in MASTER_KEYS.items()
    ]
    return union_all(reports)


def find_label_conflicts(articles: DataFrame) -> DataFrame:
    """Return article taxonomy codes that have multiple labels, flagging the most frequent label."""
    code_label_pairs = [
        struct(
            lit(label).alias("attribute"),
            col(code).alias("code"),
            col(label).alias("label"),
        )
        for label, code in LABEL_CODES.items()
    ]
    code_labels = articles.select(inline(array(*code_label_pairs))).dropna()
    label_counts = code_labels.groupBy("attribute", "code", "label").agg(
        count("*").alias("articles")
    )
    code_window = Window.partitionBy("attribute", "code")
    flagged = label_counts.withColumns(
        {
            "is_majority": row_number().over(
                code_window.orderBy(desc("articles"), "label")
            )
            == 1,
            "labels": count("*").over(code_window),
        }
    )
    return flagged.where(col("labels") > 1).drop("labels")


def taxonomy_conflicts(spark: SparkSession, feeds_folder: str) -> DataFrame:
    """Report taxonomy codes with multiple labels, which split one category across report rows."""
    return find_label_conflicts(
        build_dim_article(Feeds.in_folder(spark, feeds_folder).articles)
    )
