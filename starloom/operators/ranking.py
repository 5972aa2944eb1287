"""Top-N and running total operators that never require a whole group to fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    spark_partition_id,
    zeroifnull,
)

from starloom.scratch import materialize


def asc_nulls_last_keys(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last, the convention for all reports."""
    return [asc_nulls_last(name) for name in columns]


def desc_with_tie_break(measure: str, tie_break: str) -> list[Column]:
    return [desc(measure), asc_nulls_last(tie_break)]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in the ``place`` column.

    Spark applies the limit within each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], measures: dict[str, Column]
) -> DataFrame:
    """Add distributed running totals ordered by ``order_by``, which must have no ties.

    For each measure, adds ``<name>_before`` (the sum over all preceding rows) and ``<name>_total``.
    Rows are range-partitioned, then materialized to keep the partition boundaries stable. Each
    range is summed in its own task and offset by the totals of the preceding ranges.
    """
    ranged = df.withColumns({f"_{name}": measure for name, measure in measures.items()})
    ranged = ranged.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranged = materialize(ranged, "ranges")

    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_ranges = preceding_ranges.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_sums, offsets, output_cols = [], [], []
    for name in measures:
        total = F.sum(f"_{name}")
        range_sums.append(total.alias(f"_{name}"))
        offsets.append(
            zeroifnull(total.over(preceding_ranges)).alias(f"_{name}_offset")
        )
        offsets.append(total.over(all_ranges).alias(f"{name}_total"))
        prefix_sum = col(f"_{name}_offset") + zeroifnull(total.over(preceding_rows))
        output_cols += [prefix_sum.alias(f"{name}_before"), f"{name}_total"]

    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    range_offsets = ranged.groupBy("_range").agg(*range_sums).select("_range", *offsets)
    return ranged.join(broadcast(range_offsets), "_range").select(
        *df.columns, *output_cols
    )
