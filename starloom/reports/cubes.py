"""Multi-grouping sales reports, each computed in a single scan of the fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    grouping,
    grouping_id,
    lit,
    struct,
    when,
)

from starloom.functions.money import money_sum, percent
from starloom.operators.joins import lookup, union_all
from starloom.schemas import DIM_ARTICLE, DIM_CUSTOMER, DIM_DATE, DIM_REGION, FACT_SALES
from starloom.scratch import materialize
from starloom.star import Source, open_star, rollup_aggs

# The attributes that the star schema is designed to be sliced by.
ANALYSIS_ATTRIBUTES = (
    "date",
    "weekday",
    "week_of_year",
    "month",
    "season",
    "weather_code",
    "age_range",
    "active",
    "club_member_status",
    "region_name",
    "product_type_name",
    "product_group_name",
    "graphical_appearance_name",
    "colour_group_name",
    "sales_channel_id",
)

TAXONOMY = ("product_group_name", "product_type_name", "product_code")

_ENTITY_BY_COLUMN = {
    **dict.fromkeys(FACT_SALES.columns + DIM_DATE.columns, "sale"),
    **dict.fromkeys(DIM_CUSTOMER.columns + DIM_REGION.columns, "customer"),
    **dict.fromkeys(DIM_ARTICLE.columns, "article"),
}


def revenue_by_every_attribute(
    spark: SparkSession, source: Source, attributes: Sequence[str] = ANALYSIS_ATTRIBUTES
) -> DataFrame:
    """Return units, revenue and revenue share for each value of each given attribute.

    Attributes of the same entity have low combined cardinality, so sales are aggregated once per
    entity rather than once per attribute, and only those aggregates are unpivoted.
    """
    attributes = list(dict.fromkeys(attributes))
    if not attributes or not _ENTITY_BY_COLUMN.keys() >= set(attributes):
        raise ValueError(
            f"attributes must be some of {sorted(_ENTITY_BY_COLUMN)}, not {attributes}"
        )
    attributes_by_entity: dict[str, list[str]] = {}
    for name in attributes:
        attributes_by_entity.setdefault(_ENTITY_BY_COLUMN[name], []).append(name)

    star = open_star(spark, source).summarised(*attributes_by_entity.values())

    def unpivot_attributes(summary: DataFrame) -> DataFrame:
        attribute_cols = [name for name in summary.columns if name in attributes]
        stringified = summary.withColumns(
            {name: col(name).cast("string") for name in attribute_cols}
        )
        return stringified.unpivot(
            ["units", "revenue"], attribute_cols, "attribute", "attribute_value"
        )

    unpivoted = union_all([unpivot_attributes(summary) for summary in star.summaries])
    totals = unpivoted.groupBy("attribute", "attribute_value").agg(*rollup_aggs())
    total_revenue = star.summaries[0].agg(money_sum("revenue")).scalar()
    return totals.withColumn("revenue_pct", percent("revenue", total_revenue))


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Return a cube of units, revenue and exact buyer counts by region, product group and season.

    ``rolled_up`` is a bitmask of the dimensions a row aggregates over: 4 for region, 2 for product
    group and 1 for season. Each customer has one region, so buyer counts are additive across
    regions and only the other two dimensions need per-customer subtotals.
    """
    dimension_cols = ["product_group_name", "season"]
    purchases = open_star(spark, source).totals(
        "customer_id", "region_id", *dimension_cols
    )
    # Unlike grouping sets, explode preserves any partitioning by customer produced by the join.
    exploded = purchases.withColumn("level", explode(lit([0, 1, 2, 3])))
    masked_dimensions = {
        "product_group_name": when(col("level") < 2, col("product_group_name")),
        "season": when(col("level").isin(0, 2), col("season")),
    }
    per_buyer = (
        exploded.withColumns(masked_dimensions)
        .groupBy("customer_id", "region_id", "level", *dimension_cols)
        .agg(*rollup_aggs())
    )
    per_region = per_buyer.groupBy("region_id", "level", *dimension_cols).agg(
        *rollup_aggs(), count("*").alias("buyers")
    )
    cube = per_region.groupingSets(
        [["region_id", "level", *dimension_cols], ["level", *dimension_cols]],
        "region_id",
        "level",
        *dimension_cols,
    ).agg(
        grouping("region_id").alias("all_regions"),
        *rollup_aggs(),
        F.sum("buyers").alias("buyers"),
    )
    rolled_up = (col("all_regions") * 4 + col("level")).cast("int").alias("rolled_up")
    return cube.select(
        rolled_up, "region_id", *dimension_cols, "units", "revenue", "buyers"
    )


def taxonomy_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue by product group, type and product, with each node's share of its parent."""
    article_totals = open_star(spark, source).totals("article_id", *TAXONOMY)
    nodes = article_totals.rollup(*TAXONOMY).agg(
        (len(TAXONOMY) - bit_count(grouping_id())).alias("depth"),
        count("*").alias("articles"),
        *rollup_aggs(),
    )
    nodes = materialize(nodes, "taxonomy", partition_by=("depth",))

    def build_ancestor_key(depth: Column) -> Column:
        levels = [
            when(depth > n, col(name)).alias(name) for n, name in enumerate(TAXONOMY)
        ]
        return struct(depth.alias("depth"), *levels).alias("parent")

    inner_nodes = nodes.where(col("depth") < len(TAXONOMY))
    parents = inner_nodes.select(
        build_ancestor_key(col("depth")), col("revenue").alias("of_parent")
    )
    children = nodes.select("*", build_ancestor_key(col("depth") - 1))
    return lookup(children, parents, "parent", "left").select(
        "depth",
        *TAXONOMY,
        "articles",
        "units",
        "revenue",
        percent("revenue", "of_parent").alias("parent_pct"),
    )
