"""Assortment analysis: article similarity, frequent itemsets, buyer reach and article families."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    isnotnull,
    product,
    sha2,
    size,
    sort_array,
    unhex,
    when,
)

from starloom.functions.money import money_sum, percent
from starloom.operators.components import connected_components
from starloom.operators.coverage import greedy_cover
from starloom.operators.itemsets import find_frequent_itemsets
from starloom.operators.joins import lookup
from starloom.operators.keyed import aggregate_by_id_block
from starloom.operators.similarity import find_similar_sets
from starloom.plans.dimensions import product_key
from starloom.reports.customers import BASKET_KEY
from starloom.scratch import materialize
from starloom.star import Source, Star, open_star, revenue


def _build_buyer_sets(star: Star) -> DataFrame:
    sales = star.numbered_sales(star.customer_numbers(), "article_id")
    return sales.select("article_id", "customer_no").toDF("set_id", "member").distinct()


def similar_articles(
    spark: SparkSession, source: Source, threshold: float = 0.3, min_buyers: int = 10
) -> DataFrame:
    """Find article pairs with similar buyer sets, as candidates for bundling and cross-selling.

    Uses exact Jaccard similarity, so no qualifying pair is missed.
    """
    pairs = find_similar_sets(
        _build_buyer_sets(open_star(spark, source)), threshold, min_buyers
    )
    return pairs.toDF("article_a", "article_b", "buyers_a", "buyers_b", "similarity")


def frequent_type_sets(
    spark: SparkSession, source: Source, min_share: float = 0.005, max_size: int = 4
) -> DataFrame:
    """Find sets of product types that occur in at least ``min_share`` of baskets, with their lift.

    Lift is the ratio of an itemset's observed support to its expected support under independence.
    """
    sales = open_star(spark, source).sales(*BASKET_KEY, "product_type_no")
    types = sort_array(collect_set("product_type_no")).alias("items")
    baskets = (
        sales.groupBy(*BASKET_KEY)
        .agg(types)
        .groupBy("items")
        .agg(count("*").alias("weight"))
    )
    # These small rows fan out downstream, so fix the partition count to prevent coalescing by size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    baskets = materialize(baskets.repartition(num_partitions, "items"), "baskets")
    total_baskets = baskets.agg(F.sum("weight")).first()[0] or 1
    min_baskets = math.ceil(Fraction(str(min_share)) * total_baskets)

    frequent_itemsets = find_frequent_itemsets(baskets, min_baskets, max_size)
    memberships = frequent_itemsets.withColumn("item", explode("items"))
    item_support = memberships.where(size("items") == 1).select(
        "item", (col("weight") / total_baskets).alias("share")
    )
    with_support = lookup(memberships.where(size("items") > 1), item_support, "item")
    itemsets = with_support.groupBy("items", "weight").agg(
        product("share").alias("share_by_chance")
    )
    return itemsets.select(
        array_join(col("items").cast("array<string>"), ",").alias("type_set"),
        size("items").alias("set_size"),
        col("weight").alias("baskets"),
        (col("weight") / total_baskets / col("share_by_chance")).alias("lift"),
    )


def assortment_reach(spark: SparkSession, source: Source, picks: int = 10) -> DataFrame:
    """Greedily select articles to maximize the number of distinct buyers reached."""
    purchases = materialize(_build_buyer_sets(open_star(spark, source)), "purchases")
    selected_rows = [
        (rank, *row) for rank, row in enumerate(greedy_cover(purchases, picks), start=1)
    ]
    selected = spark.createDataFrame(
        selected_rows, "pick int, article_id bigint, new_buyers bigint"
    )
    cumulative_reach = selected.withColumn(
        "reached_buyers", F.sum("new_buyers").over(Window.orderBy("pick"))
    )
    total_buyers = (
        aggregate_by_id_block(purchases, "member").agg(F.sum("distinct_ids")).scalar()
    )
    return cumulative_reach.withColumn(
        "reach_pct", percent("reached_buyers", total_buyers)
    )


def article_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group articles into families that track a product across variants and relistings.

    Articles are linked by a shared product code, or by the same name and description. Each family
    is a connected component of these links, identified by its smallest article id.
    """
    star = open_star(spark, source)
    has_text = (col("prod_name") != "") & (col("detail_desc") != "")
    text_hash = unhex(sha2(concat(sha2("prod_name", 256), "detail_desc"), 256))
    articles = star.articles.select(
        "article_id",
        "product_code",
        product_key().alias("node"),
        when(has_text, text_hash).alias("text"),
    )
    article_revenue = star.with_orphans("article_id").aggregate(
        ["article_id"], revenue()
    )
    articles = materialize(
        articles.join(article_revenue, "article_id", "left"), "articles"
    )

    # Linking each product to the smallest node with the same text connects all that share it.
    text_nodes = articles.where(isnotnull("text")).select(
        "text", col("node").alias("a")
    )
    node_bounds = text_nodes.groupBy("text").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    shared_texts = materialize(
        node_bounds.where(col("b") != col("last")).drop("last"), "shared-texts"
    )
    components = connected_components(lookup(text_nodes, shared_texts, "text"))

    family = coalesce("component", "node")
    members = lookup(articles, components, "node", "left").withColumn("family", family)
    families = members.groupBy("family").agg(
        F.min("article_id").alias("family_id"),
        count("*").alias("family_articles"),
        count_distinct("product_code").alias("family_products"),
        money_sum("revenue").alias("family_revenue"),
    )
    families = materialize(families, "families")
    return lookup(members.select("article_id", "family"), families, "family").drop(
        "family"
    )
