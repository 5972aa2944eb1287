"""Wrap functions over Arrow text arrays as Spark UDFs with bounded memory use."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from starloom.llm.ragged import SLICE_BYTES, iter_text_slices

T = TypeVar("T")
SliceFunction = Callable[[pa.Array], pa.Array]

# Sending a batch to Python holds three copies of it off-heap, and Spark's default size is 64 MB.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def clean_text(text: Column | str) -> Column:
    """Normalize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def cache_per_worker(factory: Callable[[], T]) -> Callable[[], T]:
    """Lazily build an object once per Python worker and reuse it across consecutive tasks.

    The object's only mutable state must be caches, because a new or restarted worker rebuilds it.
    """
    cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def map_texts(
    text: Column | str,
    factory: Callable[[], SliceFunction],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply the function built by ``factory`` to whole texts, one bounded slice at a time.

    This also limits the session's Arrow batches to ``BATCH_BYTES``, unless a limit is already set.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    get_slice_function = cache_per_worker(factory)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, text_slice in iter_text_slices(texts, slice_bytes):
                yield get_slice_function()(text_slice)

    return arrow_udf(apply, return_type)(clean_text(text))


def to_struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
