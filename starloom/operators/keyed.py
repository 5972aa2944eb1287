"""Keeping one row per key: choosing among duplicates, inserting, upserting and numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    row_number,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from starloom.functions.day_sets import bit_mask
from starloom.operators.joins import (
    fits_broadcast,
    is_auto_broadcastable,
    lookup,
    filter_new_keys,
)
from starloom.operators.ranking import with_running_totals
from starloom.schemas import Table
from starloom.scratch import materialize

# The offsets of up to this many files, some 10 MB, are broadcast.
MAX_BROADCAST_FILES = 100_000


def nulls_last_struct(columns: Sequence[str]) -> Column:
    """A struct of the columns that compares them in turn, with a null after every value."""
    fields = (f"isnull(`{name}`), `{name}`" for name in columns)
    return expr(f"struct({', '.join(fields)})")


def smallest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep each key's smallest row, comparing the other columns left to right, nulls last.

    This is an aggregate, so duplicates collapse before the shuffle however many there are. The last
    column only breaks ties and gets an aggregate of its own: a reader who does not select it, such
    as a report that has no use for descriptions, never scans it.
    """
    values = [name for name in rows.columns if name not in keys]
    *leading, last = values
    winners = [F.min(nulls_last_struct(values))[last].alias(last)]
    if leading:
        winners.append(F.min(nulls_last_struct(leading)).alias("_leading"))
    chosen = rows.groupBy(*keys).agg(*winners)
    return chosen.select(*keys, *(f"_leading.{name}" for name in leading), last)


def smallest_of_repeated(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``smallest_per_key``, shuffling only a hash for each key that comes once.

    A small table, or one with too many repeated keys to broadcast, is shuffled whole.
    """
    if is_auto_broadcastable(rows):
        return smallest_per_key(rows, keys)
    hashed = rows.withColumn("_hash", xxhash64(*keys))
    repeated = _find_duplicate_hashes(hashed)
    if not fits_broadcast(repeated):
        return smallest_per_key(rows, keys)
    rivals, single = (
        hashed.join(broadcast(repeated), "_hash", how).drop("_hash")
        for how in ("left_semi", "left_anti")
    )
    return smallest_per_key(rivals, keys).unionByName(single)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep each key's row with the greatest values in the ``order`` columns."""
    values = struct(*(name for name in rows.columns if name not in keys))
    latest = rows.groupBy(*keys).agg(max_by(values, struct(*order)).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def find_duplicate_candidates(rows: DataFrame, key: str) -> DataFrame:
    """All rows of each key that comes more than once, and perhaps some of keys that do not.

    Only hashes of the keys are shuffled to find them. A small table is not worth that job.
    """
    if is_auto_broadcastable(rows):
        return rows
    hashed = rows.withColumn("_hash", xxhash64(key))
    return lookup(hashed, _find_duplicate_hashes(hashed), "_hash", "left_semi").drop(
        "_hash"
    )


def _find_duplicate_hashes(hashed: DataFrame) -> DataFrame:
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    return materialize(repeated, "repeated")


def count_surplus_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows left once ``kept`` is taken out, each distinct one with its number of ``copies``.

    ``exceptAll`` would have a single task write out all copies of a row, however many there are.
    """
    ledger = rows.withColumn("copies", lit(1)).union(kept.withColumn("copies", lit(-1)))
    return (
        ledger.groupBy(*rows.columns)
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 0")
    )


def aggregate_by_id_block(
    rows: DataFrame, key: str, *measures: Column, by: Sequence[str] = ()
) -> DataFrame:
    """``measures`` and the exact count of ``distinct_ids`` per 64 successive values of ``key``.

    A block's ids are the bits of one word. So the counts add up to ``count_distinct``, but serial
    keys are held and shuffled as a 64th of the rows.
    """
    block, bit = _block_and_bit(key)
    blocks = rows.groupBy(*by, block)
    return blocks.agg(
        zeroifnull(bit_count(bit_or(bit))).alias("distinct_ids"), *measures
    )


def exclude_ids(rows: DataFrame, unwanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not among ``unwanted``. Rows with a null key stay.

    Whole numbers are looked up 64 at a time, so that millions of serial keys fit a broadcast.
    """
    if dict(rows.dtypes)[key] != "bigint":
        return lookup(rows, unwanted.select(key).distinct(), key, "left_anti").select(
            *rows.columns
        )
    block, bit = _block_and_bit(key)
    words = materialize(
        unwanted.groupBy(block).agg(bit_or(bit).alias("_word")), "id-blocks"
    )
    marked = lookup(rows.select("*", block), words, "id_block", "left")
    return marked.where(zeroifnull(col("_word").bitwiseAND(bit)) == 0).select(
        *rows.columns
    )


def _block_and_bit(key: str) -> tuple[Column, Column]:
    return shiftright(key, 6).alias("id_block"), bit_mask(
        col(key).bitwiseAND(63).cast("int")
    )


def get_rows_to_insert(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """What an insert-if-absent adds: one incoming row for each key that the target lacks."""
    return filter_new_keys(
        target, smallest_per_key(incoming.where(isnotnull(key)), [key]), key
    )


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target with ``changes``, unique by ``keys``, replacing or adding whole rows."""
    return target.join(changes.select(*keys), list(keys), "left_anti").unionByName(
        changes
    )


def conform_to_schema(
    rows: DataFrame, table: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Select a table's columns in its order and types; an omitted column takes its default."""
    omitted = {
        name: lit(v) for name, v in table.defaults.items() if name not in rows.columns
    }
    typed = [col(name).cast(kind) for name, kind in table.types.items()]
    return rows.withColumns(omitted).select(*keep, *typed)


def with_serial_key(
    stored: DataFrame, name: str, after: int = 0, scope: Sequence[str] = ()
) -> DataFrame:
    """Number all rows of one Parquet folder without gaps from ``after + 1``, anew in each scope.

    A row's number is its position in its file plus the rows of all earlier files. No task sees more
    than one file's rows, and a retried task gives every row the same number again.
    """
    placed = stored.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        (col("_metadata.row_index") + 1).alias("_position"),
    )
    part = [*scope, "_file"]
    so_far = F.sum("count").over(Window.partitionBy(*scope).orderBy("_file"))
    offset = (so_far - col("count")).alias("_offset")
    sizes = placed.groupBy(*part).count()
    offsets = sizes.select(*part, offset)
    if scope:
        position = row_number().over(Window.partitionBy(*part).orderBy("_position"))
        numbered = placed.withColumn("_position", position).join(offsets, part)
    elif len(stored._jdf.inputFiles()) <= MAX_BROADCAST_FILES:
        numbered = placed.join(broadcast(offsets), part)
    else:
        before = with_running_totals(sizes, [col("_file")], {"rows": col("count")})
        numbered = placed.join(
            before.selectExpr("_file", "rows_before AS _offset"), part
        )
    number = col("_offset") + col("_position") + after
    return numbered.select(number.alias(name), *stored.columns)
