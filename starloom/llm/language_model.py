"""Stupid-backoff scoring (Brants et al., 2007) as a partitioned join with n-gram count tables.

The plan is relational, and the full model is never held on a single node:

1. explode the documents into n-grams, and count each n-gram per chunk of documents;
2. partition by n-gram hash, and sum the counts into that partition's count table;
3. join the table to the partition's exploded n-grams;
4. shuffle the counts back to their chunk, apply backoff, and sum per document.

Step 1 pre-aggregates each n-gram to one entry per chunk, so there are no hot keys. All entries sent
from one chunk to one partition are shuffled as a single row of packed arrays, because one Spark row
per entry would take five times the space.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, try_divide, xxhash64

from starloom.llm.hashing import (
    GOLDEN_RATIO_64,
    WORD_BYTES,
    WordHashes,
    extend,
    hash_words,
)
from starloom.llm.ragged import (
    to_binary_array,
    get_byte_buffers,
    distinct,
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    expand_spans,
    iter_text_slices,
)
from starloom.llm.tasks import clean_text

CHUNK_BYTES = 6 << 20
_ROW_BYTES = 64
# Number of hash bytes that identify an n-gram within its partition (about two million entries).
_KEY_BYTES = 6
_CHUNK_COUNT_BYTES = 4
_COUNT_BYTES = 6
# Sentinel for an n-gram that would start before the beginning of its text.
_NO_NGRAM = 0

_SCORE_SCHEMA = (
    "doc_id long, n_words long, log10_score double, words_by_order array<long>"
)


def compute_backoff_scores(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Score each ``text`` using n-gram counts from ``training`` (default: all other documents).

    A word's score is the relative frequency of the longest known n-gram ending in it, multiplied by
    ``backoff`` for each longer unknown one. The unigram score is ``count / (words + 1)``, with a
    count of one for out-of-vocabulary words. Words are runs of letters and digits, with ASCII
    letters lowercased.

    The result has ``doc_id``, ``n_words``, ``log10_score``, ``perplexity`` and ``words_by_order``,
    which counts the words by longest match: unknown, unigram, bigram and so on. A null or empty
    text has no words, a score of 0 and a null perplexity. Each row is a separate document, even if
    its id is null or duplicated. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), clean_text("text").alias("text"))
    texts = texts.withColumns({"scored": lit(True), "counted": lit(training is None)})
    if training is not None:
        training_texts = training.select(
            lit(None), clean_text("text"), lit(False), lit(True)
        )
        texts = texts.union(training_texts)
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    num_chunks = math.ceil(total_bytes / chunk_bytes)
    # About as many partitions as chunks, so that a count table is no larger than a chunk's n-grams.
    partition_bits = max(1, round(math.log2(num_chunks)))
    chunk_id = pmod(xxhash64("doc_id", "text"), lit(num_chunks)).cast("int")
    by_chunk = _partition_by_group(
        texts.withColumn("chunk", chunk_id), "chunk", num_chunks
    )

    exploded = by_chunk.applyInArrow(
        lambda rows: _explode_ngrams(rows, order, partition_bits),
        "chunk int, partition int, gram_gaps binary, counts binary",
    )
    joined = _partition_by_group(
        exploded, "partition", 1 << partition_bits
    ).applyInArrow(_count_and_join, "chunk int, partition int, counts binary")
    scores = by_chunk.cogroup(
        _partition_by_group(joined, "chunk", num_chunks)
    ).applyInArrow(
        lambda rows, counts: _score_documents(rows, counts, order, backoff),
        _SCORE_SCHEMA,
    )
    mean_score = try_divide("log10_score", "n_words")
    return scores.withColumn("perplexity", F.pow(10, -mean_score))


def _partition_by_group(
    rows: DataFrame, group_col: str, num_groups: int
) -> GroupedData:
    """Assign one partition per group. Groups are few and balanced, so hashing would add skew."""
    return rows.repartitionById(num_groups, group_col).groupBy(group_col)


def _explode_ngrams(rows: pa.Table, order: int, partition_bits: int) -> pa.Table:
    """Pack a chunk's distinct n-grams and their training counts into one row per partition."""
    words = _hash_chunk_words(rows)
    occurrences = _grams(words, order)
    train_ngrams = np.sort(
        occurrences[
            :, rows["counted"].to_numpy()[offsets_to_row_indices(words.offsets)]
        ],
        None,
    )
    ngrams = distinct(occurrences.ravel())
    counts = np.diff(np.searchsorted(train_ngrams, ngrams), append=len(train_ngrams))

    partitions = (ngrams >> 64 - partition_bits).astype(np.int32)
    offsets = np.append(np.flatnonzero(run_start_mask(partitions)), len(ngrams))
    keys = (ngrams << partition_bits >> 64 - 8 * _KEY_BYTES).view(np.int64)
    deltas = np.where(run_start_mask(partitions), keys, np.diff(keys, prepend=0))
    columns = {
        "chunk": pa.repeat(rows["chunk"][0], len(offsets) - 1),
        "partition": partitions[offsets[:-1]],
        "gram_gaps": _compress_integers(deltas, offsets, _KEY_BYTES),
        "counts": _compress_integers(counts, offsets, _CHUNK_COUNT_BYTES),
    }
    return pa.table(columns)


def _count_and_join(rows: pa.Table) -> pa.Table:
    """Sum a partition's counts and join the totals to each row's n-grams, preserving order."""
    deltas, offsets = _decompress_integers(rows["gram_gaps"], _KEY_BYTES)
    prefix_sums = lengths_to_offsets(deltas)
    keys = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    exploded = pa.table(
        {
            "gram": keys,
            "count": _decompress_integers(rows["counts"], _CHUNK_COUNT_BYTES)[0],
        }
    )
    count_table = exploded.group_by("gram", use_threads=False).aggregate(
        [("count", "sum")]
    )
    joined = count_table["count_sum"].take(
        pc.index_in(exploded["gram"], count_table["gram"])
    )
    counts = _compress_integers(joined.to_numpy(), offsets, _COUNT_BYTES)
    return rows.select(["chunk", "partition"]).append_column("counts", counts)


def _score_documents(
    rows: pa.Table, count_rows: pa.Table, order: int, backoff: float
) -> pa.Table:
    words = _hash_chunk_words(rows)
    doc_idx = offsets_to_row_indices(words.offsets)
    occurrences = _grams(words, order)
    # Partitions are hash ranges, so the counts align with the chunk's sorted n-grams.
    totals = _decompress_integers(
        count_rows.sort_by("partition")["counts"], _COUNT_BYTES
    )[0]
    ngrams = distinct(occurrences.ravel())
    is_counted = rows["counted"].to_numpy()[doc_idx]

    def count_in_other_docs(hashes: np.ndarray) -> np.ndarray:
        unique, inverse = np.unique(hashes, return_inverse=True)
        ngram_doc_keys = inverse * len(rows) + doc_idx
        _, key_idx, doc_counts = np.unique(
            ngram_doc_keys, return_inverse=True, return_counts=True
        )
        counts = (
            totals[np.searchsorted(ngrams, unique)][inverse]
            - doc_counts[key_idx] * is_counted
        )
        return counts * (hashes != _NO_NGRAM)

    context_counts = count_in_other_docs(occurrences[0]) + 1
    frequency = 1 / context_counts
    matched_order = np.zeros(len(doc_idx), np.int64)
    for hashes in occurrences[1:]:
        counts = count_in_other_docs(hashes) * (context_counts > 0)
        np.divide(counts, context_counts, out=frequency, where=counts > 0)
        matched_order += counts > 0
        context_counts = np.roll(counts, 1)
    max_order = (occurrences[1:] != _NO_NGRAM).sum(axis=0)
    scores = np.log10(frequency) + (
        max_order - np.maximum(matched_order, 1)
    ) * math.log10(backoff)

    by_order = np.bincount(
        doc_idx * (order + 1) + matched_order, minlength=len(rows) * (order + 1)
    )
    columns = {
        "doc_id": rows["doc_id"],
        "n_words": np.diff(words.offsets),
        "log10_score": np.bincount(doc_idx, scores, len(rows)).astype(float),
        "words_by_order": to_list_array(
            by_order, np.arange(len(rows) + 1) * (order + 1)
        ),
    }
    return pa.table(columns).filter(rows["scored"])


def _hash_chunk_words(rows: pa.Table) -> WordHashes:
    slices = iter_text_slices(rows["text"].combine_chunks())
    parts = [hash_words(texts, WORD_BYTES) for _, texts in slices]
    lengths = np.concatenate([np.diff(part.offsets) for part in parts])
    return WordHashes(
        np.concatenate([part.hashes for part in parts]), lengths_to_offsets(lengths)
    )


def _grams(words: WordHashes, order: int) -> np.ndarray:
    """Return a matrix whose row ``n`` holds the hash of the n-gram ending at each word.

    Row 0 is constant, so the 0-gram count is the total word count.
    """
    position = expand_spans(np.zeros_like(words.offsets[1:]), np.diff(words.offsets))
    ngrams = np.full((order + 1, len(position)), GOLDEN_RATIO_64)
    for n in range(1, order + 1):
        ngrams[n] = extend(np.roll(ngrams[n - 1], 1), words.hashes)
        ngrams[n, position < n - 1] = _NO_NGRAM
    return ngrams


def _compress_integers(values: np.ndarray, offsets: np.ndarray, width: int) -> pa.Array:
    """Byte-shuffle and compress each row's ``width``-byte integers, least significant bytes first.

    This layout turns the high bytes of small values into runs that compress well.
    """
    packed = np.empty(len(values) * width, np.uint8)
    for byte, positions in enumerate(_iter_byte_positions(offsets, width)):
        packed[positions] = (values >> 8 * byte).astype(np.uint8)
    return _map_binary_rows(
        zstandard.ZstdCompressor(1).compress, to_binary_array(packed, offsets * width)
    )


def _decompress_integers(
    rows: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    packed, byte_offsets = get_byte_buffers(
        _map_binary_rows(zstandard.ZstdDecompressor().decompress, rows)
    )
    values = np.zeros((len(packed) // width, 8), np.uint8)
    for byte, positions in enumerate(
        _iter_byte_positions(byte_offsets // width, width)
    ):
        values[:, byte] = packed[positions]
    return values.view("<i8").ravel(), byte_offsets // width


def _map_binary_rows(
    func: Callable[[bytes], bytes], rows: pa.Array | pa.ChunkedArray
) -> pa.Array:
    return pa.array(map(func, rows.to_pylist()), pa.binary())


def _iter_byte_positions(offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    lengths = np.diff(offsets)
    base_pos = expand_spans(offsets[:-1] * width, lengths)
    stride = np.repeat(lengths, lengths)
    return (base_pos + byte * stride for byte in range(width))
