"""Customer lifetime value (CLV) estimation.

Each week, an active buyer has some probability of purchasing and some probability of churning.
Churn is permanent and unobserved, and both probabilities vary between buyers. This is the
discrete-time model of Fader, Hardie and Shang (2010), with the distribution of the probabilities
estimated on a grid instead of assumed to be beta.

Three week counts are sufficient statistics for a buyer's history, so a year has under 26,000
distinct histories regardless of the number of buyers. Spark counts the buyers per history, and the
model is fitted to those counts.
"""

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    datediff,
    desc,
    floor,
    lit,
)

from starloom.functions.calendar import year_start
from starloom.functions.day_sets import bit_mask
from starloom.functions.money import MONEY, to_money, money_sum, rounded_quotient
from starloom.operators.ranking import asc_nulls_last_keys
from starloom.scratch import materialize
from starloom.star import Source, open_star, revenue

WEEKS_PER_YEAR = 52
FITTING_STEPS = 100
# Prior weight, in shopping weeks, for shrinking a buyer's mean spend toward the population mean.
SPEND_PRIOR_WEEKS = 2

_HISTORY_COLUMNS = ["repeat_weeks", "weeks_to_last", "weeks_observed"]
_SHOP, _LEAVE = (
    axis.ravel()
    for axis in np.meshgrid(np.geomspace(0.005, 0.98, 20), np.geomspace(1e-3, 0.3, 8))
)


def _forecast_activity(
    histories: pd.DataFrame, weeks: int, yearly_discount: float
) -> pd.DataFrame:
    """Estimate the active probability and discounted expected shopping weeks for each history."""
    repeats, to_last, observed = (
        histories[[name]].to_numpy(float) for name in _HISTORY_COLUMNS
    )
    p_idle = (1 - _SHOP) * (1 - _LEAVE)
    p_up_to_last = (
        _SHOP**repeats * (1 - _SHOP) ** (to_last - repeats) * (1 - _LEAVE) ** to_last
    )
    p_idle_since = p_idle ** (observed - to_last)
    active_likelihood = p_up_to_last * p_idle_since
    likelihood = active_likelihood + p_up_to_last * _LEAVE * (1 - p_idle_since) / (
        1 - p_idle
    )

    buyer_counts = histories["count"].to_numpy(float)
    prior = np.full(len(_SHOP), 1 / len(_SHOP))
    for _ in range(FITTING_STEPS):
        prior *= (
            (buyer_counts / (likelihood @ prior))
            @ likelihood
            / max(buyer_counts.sum(), 1)
        )

    decay = (1 - _LEAVE) / (1 + yearly_discount) ** (1 / WEEKS_PER_YEAR)
    future_weeks = _SHOP * decay * (1 - decay**weeks) / (1 - decay)
    return histories[_HISTORY_COLUMNS].assign(
        active_probability=active_likelihood @ prior / (likelihood @ prior),
        expected_shopping_weeks=active_likelihood
        @ (prior * future_weeks)
        / (likelihood @ prior),
    )


def customer_lifetime_value(
    spark: SparkSession,
    source: Source,
    weeks: int = 3 * WEEKS_PER_YEAR,
    yearly_discount: float = 0.1,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Estimate each buyer's discounted revenue over the ``weeks`` starting at ``as_of``.

    ``as_of`` defaults to, and is capped at, the start of the next year. The result includes age
    range and region, so that segments can be ranked by summing ``lifetime_value``.
    """
    star = open_star(spark, source)
    as_of = min(as_of or datetime.date.max, year_start(star.year + 1))
    weeks_ago = floor((datediff(lit(as_of), "date") - 1) / 7).cast("int")
    week_bitmap = bit_or(bit_mask(weeks_ago))
    buyers = star.before(as_of).aggregate(
        ["customer_id", "age_range", "region_id"],
        revenue(),
        (bit_count(week_bitmap) - 1).alias("repeat_weeks"),
        (F.max(weeks_ago) - F.min(weeks_ago)).alias("weeks_to_last"),
        F.max(weeks_ago).alias("weeks_observed"),
    )
    buyers = materialize(buyers, "buyers").withColumn(
        "shopping_weeks", col("repeat_weeks") + 1
    )

    activity_forecast = spark.createDataFrame(
        _forecast_activity(
            buyers.groupBy(*_HISTORY_COLUMNS).count().toPandas(), weeks, yearly_discount
        ),
        "repeat_weeks int, weeks_to_last int, weeks_observed int, "
        "active_probability double, expected_shopping_weeks double",
    )
    total_spend = col("revenue").cast("double")
    # Average over buyers rather than weeks, so that one very large account does not dominate.
    prior_spend = buyers.agg(avg(total_spend / col("shopping_weeks"))).scalar()
    effective_weeks = col("shopping_weeks") + SPEND_PRIOR_WEEKS
    smoothed_spend = (total_spend + prior_spend * SPEND_PRIOR_WEEKS) / effective_weeks
    # The forecast has one row per distinct history, so it is small enough to broadcast.
    return buyers.join(broadcast(activity_forecast), _HISTORY_COLUMNS).select(
        "customer_id",
        "age_range",
        "region_id",
        "shopping_weeks",
        "revenue",
        "active_probability",
        "expected_shopping_weeks",
        to_money(smoothed_spend * col("expected_shopping_weeks")).alias(
            "lifetime_value"
        ),
    )


def segment_future_worth(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate lifetime value by region and age range, sorted by descending total."""
    segments = customer_lifetime_value(spark, source).groupBy("region_id", "age_range")
    totals = segments.agg(
        count("*").alias("buyers"),
        money_sum("revenue").alias("revenue"),
        money_sum("lifetime_value").alias("future_worth"),
        rounded_quotient(money_sum("lifetime_value"), count("*"), MONEY).alias(
            "worth_per_buyer"
        ),
    )
    return totals.orderBy(
        desc("future_worth"), *asc_nulls_last_keys("region_id", "age_range")
    )
