"""Customer segmentation and repurchase propensity, trained with MLlib on customer aggregates."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    when,
)

from starloom.functions.calendar import year_start
from starloom.reports.customers import recency_frequency_spend
from starloom.scratch import materialize
from starloom.star import Source, open_star, units

_RFM_COLUMNS = ("recency_days", "shopping_days", "revenue")
RECENT_DAYS = 60


def customer_clusters(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Segment the buyers by k-means over standardised log recency, frequency and spend."""
    buyers = materialize(recency_frequency_spend(open_star(spark, source)), "buyers")
    log_rfm = [log1p(name) for name in _RFM_COLUMNS]
    moments = [
        struct(
            avg(x).alias("mean"), when(F.min(x) < F.max(x), stddev_pop(x)).alias("sd")
        )
        for x in log_rfm
    ]
    stats = buyers.agg(*moments).first()
    scaled = [
        (x - stat.mean) / stat.sd
        for x, stat in zip(log_rfm, stats, strict=True)
        if stat.sd
    ]
    if not scaled:
        return buyers.withColumn("segment", lit(0))
    points = buyers.withColumn("features", array_to_vector(array(*scaled)))
    return (
        _fit_segments(points.select("features"), segments)
        .transform(points)
        .drop("features")
    )


def _fit_segments(points: DataFrame, segments: int) -> KMeansModel:
    """Fit k-means, retrying with more initialisation steps if any cluster is empty.

    Initialisation can miss rare points when most buyers are similar. Raises ``RuntimeError`` if
    clusters remain empty even though there are enough distinct points to fill them.
    """
    for steps in (2, 10, 50):
        kmeans = KMeans(k=segments, initSteps=steps, seed=steps, maxIter=200, tol=2e-3)
        model = kmeans.setPredictionCol("segment").fit(points)
        num_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_clusters == segments
            or num_clusters == points.distinct().limit(segments).count()
        ):
            return model
    raise RuntimeError(f"k-means found only {num_clusters} of {segments} segments")


def _behaviour_features(cutoff: datetime.date, year: int) -> Column:
    """Aggregate a customer's shopping days before ``cutoff`` into features, or null if none exist.

    Counts are normalised to rates, so that they are comparable across different history lengths.
    """
    days_ago = when(col("date") < cutoff, datediff(lit(cutoff), "date"))
    elapsed_days = (cutoff - year_start(year)).days
    features = array(
        ln(F.min(days_ago)),
        ln(count(days_ago) / elapsed_days),
        ln(count(days_ago) / (F.max(days_ago) + RECENT_DAYS)),
        log1p(count_if(days_ago <= RECENT_DAYS)),
        ln(avg(when(days_ago.isNotNull(), col("units")))),
    )
    return when(count(days_ago) > 0, features)


def repurchase_propensity(
    spark: SparkSession, source: Source, days: int = 92
) -> DataFrame:
    """Return each existing buyer's repurchase probability and outcome for the year's last ``days``.

    A logistic regression is trained on the preceding period of equal length, which prevents data
    leakage from the prediction period.
    """
    star = open_star(spark, source)
    period = datetime.timedelta(days=days)
    cutoff = year_start(star.year + 1) - period
    train_cutoff = cutoff - period
    if not year_start(star.year) < train_cutoff < cutoff:
        raise ValueError(f"two periods of {days} days leave no history to learn from")

    customer_cols = ["customer_id", "active", "fn"]
    last_before_cutoff = F.max(when(col("date") < cutoff, col("date")))
    daily_purchases = star.aggregate([*customer_cols, "date"], units())
    buyers = daily_purchases.groupBy(*customer_cols).agg(
        _behaviour_features(train_cutoff, star.year).alias("then"),
        (last_before_cutoff >= train_cutoff).cast("double").alias("label"),
        _behaviour_features(cutoff, star.year).alias("now"),
        datediff(lit(cutoff), last_before_cutoff).alias("recency_days"),
        (F.max("date") >= cutoff).alias("bought_again"),
    )
    buyers = materialize(buyers.where(isnotnull("now")), "buyers")

    def assemble_features(behaviour_col: str) -> DataFrame:
        flags = array(
            *(col(flag).eqNullSafe(1).cast("double") for flag in ("active", "fn"))
        )
        features = array_to_vector(concat(col(behaviour_col), flags))
        return buyers.where(isnotnull(behaviour_col)).withColumn("features", features)

    train_df = assemble_features("then")
    test_df = assemble_features("now")
    total, positives = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    if 0 < positives < total:
        test_df = (
            LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df).transform(test_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((positives + 1) / (total + 2))
    return test_df.select(
        "customer_id", "recency_days", "bought_again", probability.alias("probability")
    )
