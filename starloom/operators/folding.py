"""High-cardinality aggregations that need at most one shuffle."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from starloom.functions.packed_ids import pack_id_columns, unpack_id_columns
from starloom.operators.joins import KeySource

ROWS_PER_TASK = 500_000

Transform = Callable[[DataFrame], DataFrame]


def aggregate_by_key(
    df: DataFrame, key: str, prepare: Transform, agg_fn: Transform
) -> DataFrame:
    """Compute ``agg_fn(prepare(df))`` for transforms that process each key independently.

    Both transforms receive the key in packed form.

    With nearly as many groups as rows, map-side aggregation barely reduces the data and exhausts
    the scan tasks' memory. Rows are therefore repartitioned by key first, with the partition count
    scaled to the row count. Hot keys skip this step: they do benefit from map-side aggregation,
    and repartitioning them would cause skew.
    """
    key_source = KeySource(df, key)
    hot_keys = key_source.shards([key]).select(key)

    def prepare_subset(how: str) -> DataFrame:
        return prepare(pack_id_columns(df.join(broadcast(hot_keys), key, how), key))

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, key_source.estimated_rows() // ROWS_PER_TASK + 1)
    aggregated = agg_fn(prepare_subset("left_anti").repartition(num_partitions, key))
    if not hot_keys.isEmpty():
        aggregated = aggregated.unionByName(agg_fn(prepare_subset("left_semi")))
    return unpack_id_columns(aggregated, key)


def partial_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the non-key columns per key within each Arrow batch, ahead of a shuffle join.

    There is no shuffle and each task holds one batch at a time, so a key may still have many rows.
    The sums keep the input column types, which must be wide enough to hold a batch's total.
    """
    keys, columns = list(keys), df.columns
    aggregations = [(name, "sum") for name in columns if name not in keys]
    result_cols = [name if name in keys else f"{name}_sum" for name in columns]

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            summed = (
                groups.aggregate(aggregations)
                .select(result_cols)
                .rename_columns(columns)
            )
            yield from summed.cast(batch.schema).to_batches()

    return df.mapInArrow(sum_batches, df.schema)
