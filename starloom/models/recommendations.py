"""Recommend trending articles from each customer's preferred categories.

Articles are ranked by recent popularity within each category (the ``shelf`` column) and within a
global category that contains all articles. A customer's score for an article is the probability
that they choose its category times the article's share of that category's popularity. The best
candidates are therefore the top-ranked articles in their categories, which avoids scoring every
customer against the whole catalogue.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    sequence,
    when,
)

from starloom.operators.joins import lookup
from starloom.operators.ranking import (
    desc_with_tie_break,
    top_n_per_group,
    with_running_totals,
)
from starloom.plans.dimensions import get_article_attributes
from starloom.scratch import materialize
from starloom.sources.feeds import Feeds
from starloom.star import Star

POPULARITY_HALF_LIFE_DAYS = 14
# Minimum share of a customer's purchased articles for a category to count as preferred.
MIN_PREFERENCE = 0.15
# Pseudo-count of purchases that sets each customer's weight for the global category.
GENERAL_INTEREST = 2

_ALL_ARTICLES = "*"
_TOP_RANKS = 100
_RANKS_PER_ROW = 1_000


def _rank_articles_by_category(
    purchases: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each sold article's zero-based ``rank`` and ``share``, per category and globally."""
    decay = F.pow(0.5, col("days_ago") / POPULARITY_HALF_LIFE_DAYS)
    # Integer sums are order-independent, so ranks stay the same if a partition is recomputed.
    trends = purchases.groupBy("article_id").agg(
        F.sum(ceil(decay * 10**6)).alias("trend")
    )
    category_key = concat_ws(":", lit("range"), "index_name")
    category_trends = trends.join(categories, "article_id").select(
        "article_id",
        "trend",
        explode(array(category_key, lit(_ALL_ARTICLES))).alias("shelf"),
    )
    sort_keys = [col("shelf"), *desc_with_tie_break("trend", "article_id")]
    indexed = with_running_totals(category_trends, sort_keys, {"slots": lit(1)})
    category_stats = indexed.groupBy("shelf").agg(
        F.min("slots_before").alias("first_slot"), F.sum("trend").alias("shelf_trend")
    )
    return lookup(indexed, materialize(category_stats, "shelves"), "shelf").select(
        "shelf",
        (col("slots_before") - col("first_slot")).alias("rank"),
        "article_id",
        (col("trend") / col("shelf_trend")).alias("share"),
    )


def _get_category_preferences(
    purchases: DataFrame, rankings: DataFrame, n: int, min_preference: float
) -> DataFrame:
    """Return a ``weight`` and search ``depth`` for each customer and preferred category.

    ``depth`` covers enough top ranks to leave ``n`` candidates after excluding past purchases.
    """
    groups = lookup(purchases, rankings.drop("share"), "article_id").groupBy(
        "customer_no", "shelf"
    )
    counts = groups.agg(
        count("*").alias("bought"), count_if(col("rank") < _TOP_RANKS).alias("in_front")
    ).withColumn("all_bought", F.max("bought").over(Window.partitionBy("customer_no")))
    affinity = when(col("shelf") == _ALL_ARTICLES, GENERAL_INTEREST).otherwise(
        col("bought")
    )
    fits_in_top_ranks = col("in_front") + n <= _TOP_RANKS
    max_excluded = when(fits_in_top_ranks, col("in_front")).otherwise(col("bought"))
    return counts.where(col("bought") >= col("all_bought") * min_preference).select(
        "customer_no",
        "shelf",
        (affinity / (col("all_bought") + GENERAL_INTEREST)).alias("weight"),
        (max_excluded + n).alias("depth"),
    )


def recommend(
    star: Star,
    categories: DataFrame,
    as_of: datetime.date,
    n: int,
    min_preference: float = MIN_PREFERENCE,
) -> DataFrame:
    """Return each buyer's top ``n`` unpurchased articles, based on sales before ``as_of``."""
    days_ago = datediff(lit(as_of), F.max("date")).alias("days_ago")
    training = star.before(as_of)
    pair_keys = ["customer_no", "article_id"]
    id_map = training.customer_numbers()
    sales = training.numbered_sales(id_map, "article_id", "date")
    purchases = materialize(sales.groupBy(*pair_keys).agg(days_ago), "owned")
    rankings = materialize(_rank_articles_by_category(purchases, categories), "shelves")

    # An account that has bought nearly everything needs a whole category as candidates. To avoid
    # skew, split the ranks into chunks and distribute them across tasks.
    offsets = sequence(lit(0), col("depth") - 1, lit(_RANKS_PER_ROW))
    chunks = _get_category_preferences(
        purchases, rankings, n, min_preference
    ).withColumn("first", explode(offsets))
    chunks = materialize(chunks.repartition("customer_no", "first"), "runs")
    ranks = sequence("first", least(col("first") + _RANKS_PER_ROW, "depth") - 1)
    candidate_ranks = chunks.withColumn("rank", explode(ranks))
    candidates = lookup(candidate_ranks, rankings, ["shelf", "rank"]).groupBy(
        *pair_keys
    )
    scored = candidates.agg(F.max(col("weight") * col("share")).alias("score"))
    unseen = scored.join(purchases, pair_keys, "left_anti")
    top_n = top_n_per_group(
        unseen, ["customer_no"], desc_with_tie_break("score", "article_id"), n
    )
    return top_n.join(id_map, "customer_no").select(
        "customer_id", "place", "article_id", "score"
    )


def article_recommendations(
    spark: SparkSession,
    feeds_folder: str,
    as_of: datetime.date | None = None,
    n: int = 12,
    min_preference: float = MIN_PREFERENCE,
) -> DataFrame:
    """Recommend unpurchased articles to each buyer.

    ``as_of`` defaults to 1 December, leaving December as a holdout period for evaluation.
    """
    feeds = Feeds.in_folder(spark, feeds_folder)
    star = Star.from_feeds(feeds)
    categories = get_article_attributes(feeds.articles, ["index_name"])
    return recommend(
        star, categories, as_of or datetime.date(star.year, 12, 1), n, min_preference
    )
