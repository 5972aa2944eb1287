"""Benchmark decontamination that also detects questions with changed numbers, names and units.

Benchmark items and documents are split into token windows. Each window has two join keys, a hash of
its exact wording and a hash of its template, and the two sides are hash-joined on them. A
fixed-size Bloom filter drops nearly all clean windows before the join, with no false negatives.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    inline,
    isnotnull,
    isnull,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from starloom.llm.corpus import exclude_doc_ids
from starloom.llm.ragged import iter_text_slices
from starloom.llm.tasks import clean_text, cache_per_worker
from starloom.llm.templates import Canonicaliser, Lexicon, Tokens
from starloom.operators.joins import lookup
from starloom.scratch import materialize

# The filter has 2**26 bits (8 MB), giving a false positive rate of 1 in 67 per million keys.
FILTER_BITS = 26

_WINDOW_SCHEMA = (
    "id long, key long, length int, verbatim boolean, pattern long, names array<long>,"
    " start long, stop long"
)
_PAIR_KEYS = ["doc_id", "item_id"]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    min_item_tokens: int = 5,
    lexicon: Lexicon = Lexicon(),
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Return one row per ``doc_id`` and benchmark ``item_id`` whose ``text`` shares a window.

    A pair is a leak if any window matches exactly (``verbatim``), or if templates match and slot
    values map one-to-one within every matching window. Name substitutions must also be consistent
    across windows. Numbers and units are exempt from that check because distant values are often
    equal by chance. ``start`` and ``stop`` are code point offsets into the document that span all
    matches.

    An item shorter than the window must match in full. Items under ``min_item_tokens``, null or
    empty texts, rows with a null id, and empty tables produce no matches. Rows with the same id are
    treated as one. Other columns are ignored.
    """
    get_canonicaliser = cache_per_worker(lambda: Canonicaliser(lexicon))

    def iter_item_windows(texts: pa.Array) -> Iterator[dict]:
        tokens = get_canonicaliser()(texts)
        lengths = np.minimum(np.diff(tokens.offsets), window)[tokens.text]
        for length in range(min(min_item_tokens, window), window + 1):
            starts = np.flatnonzero(
                (lengths == length) & (tokens.tokens_left >= length)
            )
            yield from _iter_keyed_windows(tokens, starts, length)

    item_windows = _extract_windows(benchmark, "item_id", iter_item_windows)
    window_lengths = [
        row.length for row in item_windows.select("length").distinct().collect()
    ]
    key_filter = docs.sparkSession.sparkContext.broadcast(
        _build_key_filter(item_windows, filter_bits)
    )

    def iter_doc_windows(texts: pa.Array) -> Iterator[dict]:
        tokens = get_canonicaliser()(texts)
        for length in window_lengths:
            starts = np.flatnonzero(tokens.tokens_left >= length)
            yield from _iter_keyed_windows(tokens, starts, length, key_filter.value)

    item_keys = item_windows.selectExpr(
        "key", "verbatim", "item_id", "pattern AS item_pattern", "names AS item_names"
    )
    matches = lookup(
        _extract_windows(docs, "doc_id", iter_doc_windows),
        item_keys,
        ["key", "verbatim"],
    )
    span = F.min("start").alias("start"), F.max("stop").alias("stop")
    per_window = matches.groupBy(*_PAIR_KEYS, "key", "verbatim", "item_pattern").agg(
        bool_or(col("pattern") == col("item_pattern")).alias("consistent"), *span
    )
    per_pair = per_window.groupBy(_PAIR_KEYS).agg(
        bool_or("verbatim").alias("verbatim"),
        bool_and("consistent").alias("consistent"),
        *span,
    )
    candidates = materialize(
        per_pair.where("verbatim OR consistent").drop("consistent"), "suspects"
    )
    template_only = candidates.where("NOT verbatim")
    if template_only.isEmpty():
        return candidates
    inconsistent = _find_inconsistent_name_pairs(
        matches.join(template_only, _PAIR_KEYS, "left_semi")
    )
    return candidates.join(inconsistent, _PAIR_KEYS, "left_anti")


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the leaked items for each row of ``docs``.

    ``item_ids`` lists all leaked items, and ``reparameterised_item_ids`` lists those matched only
    by template. See ``find_leaks`` for options and edge cases.
    """
    template_only_id = when(~col("verbatim"), col("item_id"))
    id_cols = {"item_ids": col("item_id"), "reparameterised_item_ids": template_only_id}
    leaks = find_leaks(docs, benchmark, **options).groupBy("doc_id")
    leaks = leaks.agg(
        *(sort_array(collect_list(c)).alias(name) for name, c in id_cols.items())
    )
    flagged = lookup(
        docs.select("doc_id"), materialize(leaks, "leaks"), "doc_id", "left"
    )
    return flagged.select(
        "doc_id",
        isnotnull("item_ids").alias("contaminated"),
        *(coalesce(name, array()).alias(name) for name in id_cols),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` reports, preserving all columns."""
    contaminated_ids = (
        find_leaks(docs, benchmark, **options).select("doc_id").distinct()
    )
    return exclude_doc_ids(docs, contaminated_ids)


def _find_inconsistent_name_pairs(matches: DataFrame) -> DataFrame:
    """Return the document-item pairs where the item's names do not each have a distinct substitute.

    A valid substitute replaces a name in every matched item window that contains the name. A
    document with several rewritten copies of an item has several substitutes per name.
    """
    window_id = xxhash64("key", "item_names").alias("window")
    name_pairs = inline(arrays_zip("item_names", "names")).alias("name", "stand_in")
    slots = matches.select(*_PAIR_KEYS, window_id, name_pairs).distinct()
    window_count = count_distinct("window").alias("windows")
    per_name = slots.groupBy(*_PAIR_KEYS, "name").agg(window_count)
    per_substitute = slots.groupBy(*_PAIR_KEYS, "name", "stand_in").agg(window_count)
    per_pair = per_name.join(
        per_substitute, [*_PAIR_KEYS, "name", "windows"], "left"
    ).groupBy(_PAIR_KEYS)
    per_pair = per_pair.agg(
        bool_or(isnull("stand_in")).alias("unsteady"),
        (count_distinct("stand_in") < count_distinct("name")).alias("merged"),
    )
    return per_pair.where("unsteady OR merged").select(_PAIR_KEYS)


def _extract_windows(df: DataFrame, id_column: str, window_fn) -> DataFrame:
    """Return each text's distinct windows. Duplicates in a text are merged before the shuffle."""

    def explode_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, texts in iter_text_slices(batch["text"]):
                for columns in window_fn(texts):
                    ids = batch["id"].take(row_offset + columns.pop("text"))
                    yield pa.record_batch({"id": ids} | columns)

    texts = df.select(
        col(id_column).cast("long").alias("id"), clean_text("text").alias("text")
    )
    windows = texts.where(isnotnull("id")).mapInArrow(explode_windows, _WINDOW_SCHEMA)
    group_cols = "key", "length", "verbatim", "pattern", "names"
    merged = windows.groupBy(col("id").alias(id_column), *group_cols)
    merged = merged.agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return materialize(merged, "windows")


def _iter_keyed_windows(
    tokens: Tokens,
    starts: np.ndarray,
    length: int,
    key_filter: np.ndarray | None = None,
) -> Iterator[dict]:
    """Yield column dicts for the verbatim and template windows whose keys pass the filter."""
    for verbatim, hash_fn in (True, tokens.wording), (False, tokens.template):
        idx = starts
        if key_filter is not None:
            keys = hash_fn(idx, length).view(np.int64)
            idx = idx[
                key_filter.take(keys >> 32 & len(key_filter) - 1) >> (keys & 63) & 1
                == 1
            ]
        if not verbatim:
            idx = idx[tokens.is_template(idx, length)]
        if len(idx):
            pattern = (
                np.zeros_like(idx) if verbatim else tokens.slot_pattern(idx, length)
            )
            yield {
                "text": tokens.text[idx],
                "key": hash_fn(idx, length).view(np.int64),
                "length": np.full(len(idx), length, np.int32),
                "verbatim": np.full(len(idx), verbatim),
                "pattern": pattern.view(np.int64),
                "names": tokens.names(idx, 0 if verbatim else length),
                "start": tokens.starts[idx],
                "stop": tokens.stops[idx + length - 1],
            }


def _build_key_filter(windows: DataFrame, filter_bits: int) -> np.ndarray:
    """Build a single-hash Bloom filter of ``2**filter_bits`` bits, stored as an int64 array.

    A key's upper 32 bits select the array element, and its low six bits select the bit within it.
    """
    bitset = np.zeros(1 << filter_bits - 6, np.int64)
    index = shiftright("key", 32).bitwiseAND(len(bitset) - 1)
    indices, masks = (
        windows.groupBy(index).agg(expr("bit_or(1L << (key & 63))")).toArrow()
    )
    bitset[indices.to_numpy()] = masks.to_numpy()
    return bitset
