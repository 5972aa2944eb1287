"""Level-wise mining of frequent itemsets up to a maximum size.

MLlib's FP-growth has no size limit, so a few baskets that contain nearly every item make it
enumerate all subsets of the items. This implementation only extends itemsets already known to be
frequent (tree projection; Agarwal, Aggarwal and Prasad, 2001).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    concat,
    explode,
    lit,
    posexplode,
    size,
    split,
)

from starloom.operators.joins import lookup, union_all
from starloom.scratch import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_weight: int, max_size: int
) -> DataFrame:
    """Return sorted itemsets whose support (total basket ``weight``) is at least ``min_weight``.

    ``baskets`` has ``items``, a sorted array of distinct integers, and a ``weight``. It is scanned
    once per level, so it should be materialized.
    """
    # Each row is a basket containing ``prefix``; ``tail`` holds the later items that may extend it.
    projected = baskets.select(
        lit("").alias("prefix"), col("items").alias("tail"), "weight"
    )
    levels = []
    for _ in range(max_size):
        candidates = projected.select("prefix", explode("tail").alias("item"), "weight")
        support = candidates.groupBy("prefix", "item").agg(
            F.sum("weight").alias("weight")
        )
        levels.append(
            materialize(support.where(col("weight") >= min_weight), "itemsets")
        )
        if len(levels) < max_size:
            projected = _extend_prefixes(projected, levels[-1])

    array_type = baskets.schema["items"].dataType.simpleString()
    items = split(concat("prefix", "item"), ",").cast(array_type).alias("items")
    return union_all(levels).select(items, "weight")


def _extend_prefixes(projected: DataFrame, frequent: DataFrame) -> DataFrame:
    extensions = frequent.groupBy("prefix").agg(collect_list("item").alias("frequent"))
    pruned = lookup(projected.where(size("tail") > 1), extensions, "prefix").withColumn(
        "tail", array_intersect("tail", "frequent")
    )
    return pruned.select("*", posexplode("tail").alias("position", "item")).select(
        concat("prefix", "item", lit(",")).alias("prefix"),
        F.slice("tail", col("position") + 2, size("tail")).alias("tail"),
        "weight",
    )
