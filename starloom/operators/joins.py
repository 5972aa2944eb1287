"""Many-to-one joins that handle large lookup tables and skewed join keys."""

import threading
from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from starloom.functions.packed_ids import (
    get_string_columns,
    pack_id_columns,
    unpack_id_columns,
)
from starloom.scratch import materialize, was_freed

# Spark's broadcast threshold is conservative because it applies to estimates from compressed files.
# A table whose actual size has been measured may be up to this multiple of the threshold.
MEASURED_HEADROOM = 12
# A key is hot above this many rows, and is then split into shards of about this size.
ROWS_PER_SHARD = 250_000
# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/100,000 of the rows and is
# joined without salting.
MAX_HOT_KEYS = 100_000
HOT_KEY_SAMPLE_RATE = 0.002


class KeySource:
    """Sampled key frequencies for the many side of a join, used to detect skew.

    ``rows`` must contain all of that side's keys and should be cheap to scan. One sample is shared
    by every join that needs hot keys, and sampling is skipped if an earlier ``hot_keys()`` result
    is passed as ``known``. The estimated counts only affect partitioning, never the result.
    """

    def __init__(self, rows: DataFrame, *columns: str, known: DataFrame | None = None):
        self.rows = rows
        self._columns = columns
        self._known = known
        self._probe: DataFrame | None = None
        self._lock = threading.Lock()

    def shards(self, keys: Sequence[str]) -> DataFrame:
        """Return the hot values of ``keys``, each with its number of salt buckets in ``_shards``.

        The result is materialized so that both join sides and any retried tasks see the same list.
        """
        num_shards = ceil(F.sum("count") / (HOT_KEY_SAMPLE_RATE * ROWS_PER_SHARD)).cast(
            "int"
        )
        shard_counts = (
            self._counts().groupBy(*keys).agg(num_shards.alias("_shards")).dropna()
        )
        hot_keys = shard_counts.where(col("_shards") > 1).orderBy(desc("_shards"))
        return materialize(hot_keys.limit(MAX_HOT_KEYS), "hot-keys")

    def hot_keys(self) -> DataFrame:
        """Return each column's hot values, with the other columns null, to store with a table."""
        counts = (
            self._sample()
            .groupingSets([[c] for c in self._columns], *self._columns)
            .count()
        )
        return counts.where(col("count") > HOT_KEY_SAMPLE_RATE * ROWS_PER_SHARD)

    def estimated_rows(self) -> int:
        """Estimate the row count. If ``known`` was given, only rows with those hot keys count."""
        return int(
            (self._counts().agg(F.sum("count")).first()[0] or 0) / HOT_KEY_SAMPLE_RATE
        )

    def _sample(self) -> DataFrame:
        return self.rows.select(*self._columns).sample(HOT_KEY_SAMPLE_RATE, seed=1)

    def _counts(self) -> DataFrame:
        if self._known is not None:
            return self._known
        with self._lock:
            if self._probe is None or was_freed(self._probe):
                counts = self._sample().groupBy(*self._columns).count()
                self._probe = materialize(counts, "key-probe")
            return self._probe


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    key_source: KeySource | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` with a broadcast join if it fits, otherwise a salted shuffle join.

    ``how`` may be ``inner`` or ``left`` if the table has at most a few rows per key, or
    ``left_semi`` or ``left_anti`` for any table.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    key_source = key_source or KeySource(rows, *keys)
    table = prefilter_by_batch_keys(table, key_source.rows, *keys)
    if how in ("left_semi", "left_anti"):
        table = table.select(*keys).distinct()
    shards = key_source.shards(keys)
    str_keys = get_string_columns(rows, keys)
    rows = pack_id_columns(rows, *str_keys)
    table = pack_id_columns(table, *str_keys)
    # Left and anti joins keep rows with null keys, so they need salting even without hot keys.
    if how in ("inner", "left_semi") and shards.isEmpty():
        return unpack_id_columns(rows.join(table, keys, how), *str_keys)
    return unpack_id_columns(
        salted_join(rows, table, keys, how, pack_id_columns(shards, *str_keys)),
        *str_keys,
    )


def with_exists_flag(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    key_source: KeySource,
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether a row's key exists in ``table``; false for null keys.

    If the table is too large to broadcast, the distinct keys in use are anti-joined against it.
    The missing keys are usually few enough to broadcast, which avoids shuffling ``rows``.
    """
    keys, known = list(keys), table.select(*keys)
    if fits_broadcast(known):
        id_cols = get_string_columns(known, keys)
        known = unpack_id_columns(pack_id_columns(known, *id_cols).distinct(), *id_cols)
        flagged_keys = broadcast(known.withColumn(flag_col, lit(True)))
        return rows.join(flagged_keys, keys, "left").withColumn(
            flag_col, isnotnull(flag_col)
        )
    used_keys = key_source.rows.select(*keys).dropna()
    str_keys = get_string_columns(rows, keys)
    known = pack_id_columns(
        prefilter_by_batch_keys(known, used_keys, *keys), *str_keys
    ).distinct()
    missing = (
        pack_id_columns(used_keys, *str_keys).distinct().join(known, keys, "left_anti")
    )
    missing = materialize(unpack_id_columns(missing, *str_keys), "unknown-keys")
    joined = lookup(
        rows, missing.withColumn(flag_col, lit(False)), keys, "left", key_source
    )
    return joined.withColumn(
        flag_col, isnull(flag_col) & ~reduce(or_, map(isnull, keys))
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check a table's size against ``spark.sql.autoBroadcastJoinThreshold``.

    It fits if it passes Spark's own estimate, or else a measurement with ``MEASURED_HEADROOM``.
    """
    threshold = _get_broadcast_threshold(table)
    estimate = estimate_size_bytes(table)
    limit = threshold * MEASURED_HEADROOM
    return estimate <= threshold or (
        estimate <= limit and measure_size_bytes(table) <= limit
    )


def is_auto_broadcastable(table: DataFrame) -> bool:
    """Check whether Spark would broadcast a table based on its estimate, without running a job."""
    return estimate_size_bytes(table) <= _get_broadcast_threshold(table)


def _get_broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the query planner's size estimate for a DataFrame, without running a job."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(table: DataFrame) -> int:
    """Sum the in-memory row sizes: 8 bytes per field, a header, and all variable-length data."""
    sizes = [lit(8 * len(table.columns) + 16)]
    for field in table.schema:
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType) or not isinstance(
            data_type, AtomicType
        ):
            sizes.append(zeroifnull(octet_length(col(field.name).cast("string"))))
    return table.agg(F.sum(reduce(add, sizes))).first()[0] or 0


def salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, shards: DataFrame
) -> DataFrame:
    """Run a shuffle join, salting each key listed in ``shards`` across ``_shards`` buckets.

    The salt comes from the input partition id rather than the row's values, so that even exact
    duplicates are distributed. Rows with a null key never match and are distributed as well.
    """
    hot_keys = broadcast(shards)
    has_null_key = reduce(or_, map(isnull, keys))
    shard_count = coalesce("_shards", lit(1))
    partition_id = spark_partition_id()
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", when(has_null_key, partition_id).otherwise(partition_id % shard_count)
    )
    replicated = table.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), shard_count - 1))
    )
    return (
        salted.drop("_shards")
        .join(replicated.drop("_shards"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def prefilter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, *keys: str
) -> DataFrame:
    """Prefilter ``existing`` by the keys in ``batch``, ahead of a join or merge.

    A small batch's keys are broadcast to filter a larger table during its scan, which avoids
    shuffling the whole table for a few rows. Otherwise ``existing`` is returned unfiltered.
    """
    batch_keys = batch.select(*keys).distinct()
    if estimate_size_bytes(batch_keys) < estimate_size_bytes(
        existing
    ) and fits_broadcast(batch_keys):
        return existing.join(broadcast(batch_keys), list(keys), "left_semi")
    return existing


def filter_new_keys(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return batch rows whose key is not in ``existing``. The batch must be unique by ``key``."""
    existing_keys = prefilter_by_batch_keys(existing.select(key), batch, key).distinct()
    return batch.join(existing_keys, key, "left_anti").select(*batch.columns)


def union_all(
    dfs: Sequence[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allow_missing_columns), dfs)
