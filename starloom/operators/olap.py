"""Pivots and percent-of-total calculations on data already aggregated to the reporting grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starloom.functions.money import money_sum, percent


def pivot_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    axis: str,
    headings: dict[object, str],
    measure: str,
    total_col: str,
) -> DataFrame:
    """Pivot a monetary ``measure`` into one column per value of ``axis``, plus a row total.

    ``headings`` maps pivot values to column names. Empty cells are 0. Conditional sums need one
    aggregation, whereas ``DataFrame.pivot`` needs two.
    """
    pivot_exprs = [
        money_sum(when(col(axis).eqNullSafe(value), col(measure))).alias(col_name)
        for value, col_name in headings.items()
    ]
    return df.groupBy(*group_cols).agg(
        *pivot_exprs, money_sum(measure).alias(total_col)
    )


def window_total(measure: str, *partition_cols: str) -> Column:
    """Sum ``measure`` over a window partitioned by ``partition_cols``.

    Each window partition runs in a single task, so use this on data aggregated to reporting labels,
    not at customer or article grain.
    """
    return F.sum(measure).over(Window.partitionBy(*partition_cols))


def percent_of_total(measure: str, *partition_cols: str) -> Column:
    """Return ``measure`` as a percentage of its ``window_total``, or null if the total is 0."""
    return percent(measure, window_total(measure, *partition_cols))
