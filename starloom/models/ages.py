"""Estimate buyers' ages from the shop ranges, sections and product groups of their purchases."""

from functools import partial

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    from_json,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.concurrency import run_concurrently
from starloom.functions.cleaning import MAX_AGE, age_range
from starloom.operators.folding import aggregate_by_key
from starloom.operators.joins import lookup, union_all
from starloom.plans.dimensions import get_article_attributes
from starloom.scratch import materialize
from starloom.sources.feeds import Feeds
from starloom.star import Star

PREFERENCE_ATTRIBUTES = ("index_name", "section_name", "product_group_name")
# Categories are hashed into this many features, which bounds the model size for any taxonomy.
NUM_PREFERENCE_FEATURES = 256
# Pseudo-count added to the denominator of each share to limit the effect of a single purchase.
SHRINKAGE_UNITS = 3
NUM_FOLDS = 4
# Predicted age when no buyer in the training folds has a known age.
FALLBACK_AGE = 35.0


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector via JSON, the only way to do so without leaving the JVM."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector)), schema)["vector"]


def _build_preference_features(
    star: Star, article_attributes: DataFrame, num_features: int
) -> DataFrame:
    """Return each buyer's ``age`` and a ``features`` vector of unit shares per hashed category."""
    feature_indices = [
        pmod(F.hash(lit(name), name), num_features) for name in PREFERENCE_ATTRIBUTES
    ]
    hashed_attributes = article_attributes.withColumns(
        dict(zip(PREFERENCE_ATTRIBUTES, feature_indices, strict=True))
    )

    def join_attributes(sales: DataFrame) -> DataFrame:
        enriched_sales = lookup(
            sales, hashed_attributes, "article_id", key_source=star.key_source
        )
        return enriched_sales.select("customer_id", *PREFERENCE_ATTRIBUTES)

    def aggregate_by_buyer(sales: DataFrame) -> DataFrame:
        exploded = sales.withColumn("feature", explode(array(*PREFERENCE_ATTRIBUTES)))
        counts = exploded.groupBy("customer_id", "feature").count()
        return counts.groupBy("customer_id").agg(
            sort_array(collect_list(struct("feature", "count"))).alias("taste"),
            (F.sum("count") / len(feature_indices) + SHRINKAGE_UNITS).alias("units"),
        )

    buyers = aggregate_by_key(
        star.lines, "customer_id", join_attributes, aggregate_by_buyer
    )
    shares = transform("taste.count", lambda count: count / col("units"))
    features = _sparse_vector(num_features, col("taste.feature"), shares)
    matched_buyers = buyers.join(star.customers, "customer_id")
    return matched_buyers.select("customer_id", "age", features.alias("features"))


def _predict_fold(buyers: DataFrame, fold: int) -> DataFrame:
    held_out = buyers.where(col("fold") == fold)
    training_set = buyers.where((col("fold") != fold) & isnotnull("age"))
    if training_set.isEmpty():
        return held_out.withColumn("prediction", lit(FALLBACK_AGE))
    ridge = LinearRegression(labelCol="age", regParam=1.0, solver="normal")
    return ridge.fit(training_set).transform(held_out)


def age_imputation(
    spark: SparkSession,
    feeds_folder: str,
    taste_features: int = NUM_PREFERENCE_FEATURES,
) -> DataFrame:
    """Predict every buyer's age and age range, so revenue with a missing age can be attributed.

    Each fold of buyers is scored by a ridge regression trained on the other folds. A buyer's own
    age never leaks into their prediction, so the known ages can be used to measure accuracy.
    """
    feeds = Feeds.in_folder(spark, feeds_folder)
    article_attributes = get_article_attributes(feeds.articles, PREFERENCE_ATTRIBUTES)
    preferences = _build_preference_features(
        Star.from_feeds(feeds), article_attributes, taste_features
    )
    buyers = preferences.withColumn("fold", pmod(xxhash64("customer_id"), NUM_FOLDS))
    buyers = materialize(buyers, "tastes")
    fold_predictions = run_concurrently(
        spark, [partial(_predict_fold, buyers, fold) for fold in range(NUM_FOLDS)]
    )
    predicted_age = least(greatest("prediction", lit(0.0)), lit(float(MAX_AGE)))
    return union_all(fold_predictions).select(
        "customer_id",
        "age",
        predicted_age.alias("predicted_age"),
        age_range(floor(predicted_age)).alias("predicted_range"),
    )
