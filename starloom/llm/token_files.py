"""Token files: a corpus stored as one stream of token ids, range coded in independent blocks.

Each block holds whole documents and can be validated and decoded alone. Layout (little-endian)::

    "SLT1" | document count: u32 | alphabet size: u32 | index size: u32
    index: zlib-compressed doc_id deltas (i64), token counts (i64) and null doc_id flags (u8)
    token ids, encoded by ``range_coder`` with a fresh model
    CRC-32 of all the above: u32

Blocks are stored as binary values in uncompressed Parquet files, one file per doc_id range. This
lets Spark's commit protocol publish complete output on any file system, and keeps reads splittable.
"""

import json
import os
import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from starloom.llm import range_coder
from starloom.llm.pieces import (
    PIECE_SLICE_BYTES,
    PiecewiseEncoder,
    build_word_normalizer,
)
from starloom.llm.ragged import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    iter_row_ranges,
    iter_text_slices,
)
from starloom.llm.tasks import clean_text, cache_per_worker
from starloom.operators.joins import lookup
from starloom.scratch import materialize

BLOCK_IDS = 1 << 21

_MAGIC = b"SLT1"
_HEADER = "<4sIII"
_HEADER_SIZE = struct.calcsize(_HEADER)
_BLOCK_SCHEMA = (
    "first_doc_id long, last_doc_id long, start_in_shard long, n_ids long, block binary"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    output_path: str,
    tokenizer_path: str | Path,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``output_path`` must not exist. Null or empty text yields only ``end_id``. Duplicate rows are
    kept; ties on doc_id are broken by text hash, and null doc_ids sort first. Other columns are
    ignored. A document with more than ``block_ids`` tokens gets its own block, and an empty
    DataFrame produces files with no blocks.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    alphabet_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    if end_id < 0 or alphabet_size > range_coder.MAX_ALPHABET:
        raise ValueError(f"ids must be from 0 to {range_coder.MAX_ALPHABET - 1}")
    get_encoder = cache_per_worker(lambda: _build_library_encoder(tokenizer_json))

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for row_offset, texts in iter_text_slices(batch["text"], PIECE_SLICE_BYTES):
                ids, offsets = get_encoder()(texts)
                with_end_ids = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                    len(offsets)
                )
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                yield pa.table(
                    [doc_ids, to_list_array(*with_end_ids)], ["doc_id", "ids"]
                )

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for doc_ids, ids in _iter_blocks(tokenize_batches(batches), block_ids):
            num_tokens = len(ids.flatten())
            block = pack_block(doc_ids, ids, alphabet_size)
            bounds = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
            yield pa.record_batch(
                bounds
                | {"start_in_shard": [start], "n_ids": [num_tokens], "block": [block]}
            )
            start += num_tokens

    texts = docs.select(col("doc_id").cast("long"), clean_text("text").alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", xxhash64("text")
    )
    blocks = sorted_texts.mapInArrow(encode_blocks, _BLOCK_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    # Rows are megabytes in size, so Parquet must check its buffer size after every row.
    write_options = {
        "parquet.page.size.row.check.min": "1",
        "parquet.enable.dictionary": "false",
    }
    blocks.write.options(**write_options).parquet(output_path, compression="none")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    blocks = spark.read.schema(f"{_BLOCK_SCHEMA}, shard int").parquet(folder)
    # The unpartitioned window only processes one row per file.
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shard_offset = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shard_starts = materialize(
        shard_sizes.select("shard", shard_offset.alias("shard_start")), "shard-starts"
    )
    start = col("shard_start") + col("start_in_shard")

    def decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_start, block in zip(batch["start"].to_pylist(), batch["block"]):
                doc_ids, ids, offsets = unpack_block(block.as_py())
                spans = {
                    "start": block_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                packed_ids = to_binary_array(ids.astype("<u4"), offsets)
                yield pa.record_batch({"doc_id": doc_ids, **spans, "ids": packed_ids})

    blocks_with_start = lookup(blocks, shard_starts, "shard").select(
        start.alias("start"), "block"
    )
    return blocks_with_start.mapInArrow(decode_blocks, _DOCUMENT_SCHEMA)


def pack_block(doc_ids: pa.Array, ids: pa.ListArray, alphabet_size: int) -> bytes:
    deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0).astype("<i8")
    counts = ids.value_lengths().to_numpy().astype("<i8")
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    index = zlib.compress(deltas.tobytes() + counts.tobytes() + null_mask.tobytes())
    header = struct.pack(_HEADER, _MAGIC, len(doc_ids), alphabet_size, len(index))
    body = (
        header + index + range_coder.compress(ids.flatten().to_numpy(), alphabet_size)
    )
    return body + _checksum(body)


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Validate and decode a block into its doc_ids, token ids and per-document offsets."""
    body, checksum = block[:-4], block[-4:]
    if not body.startswith(_MAGIC) or _checksum(body) != checksum:
        raise ValueError(
            "a token block is damaged: its magic number or checksum is wrong"
        )
    _, num_docs, alphabet_size, index_size = struct.unpack_from(_HEADER, body)
    index_end = _HEADER_SIZE + index_size
    index = zlib.decompress(body[_HEADER_SIZE:index_end])
    deltas, counts = np.frombuffer(index, "<i8", 2 * num_docs).reshape(2, num_docs)
    doc_ids = pa.array(
        deltas.cumsum(), mask=np.frombuffer(index, bool, offset=16 * num_docs)
    )
    offsets = lengths_to_offsets(counts)
    return (
        doc_ids,
        range_coder.decompress(body[index_end:], int(offsets[-1]), alphabet_size),
        offsets,
    )


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(4, "little")


def _build_library_encoder(tokenizer_json: str) -> PiecewiseEncoder:
    # Disable tokenizer threading by default: Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer_json)
    # Normalization and pre-tokenization dominate the library's runtime; plain words need neither.
    normalize_word = build_word_normalizer(config)
    tokenize = tokenizer.model.tokenize

    def encode_piece(piece: str) -> list[int]:
        if word := normalize_word(piece):
            return [token.id for token in tokenize(word)]
        return tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids

    def encode(pieces: list[str]) -> list[bytes]:
        return [array("i", encode_piece(piece)).tobytes() for piece in pieces]

    return PiecewiseEncoder(config, encode)


def _iter_blocks(
    tables: Iterable[pa.Table], block_ids: int
) -> Iterator[list[pa.Array]]:
    """Rebatch (doc_id, ids) rows, in order, into blocks of at most ``block_ids`` tokens."""

    def to_arrays(rows: pa.Table) -> list[pa.Array]:
        return [column.combine_chunks() for column in rows.columns]

    pending: list[pa.Table] = []
    for table in tables:
        rows = pa.concat_tables([*pending, table])
        counts = np.concatenate([chunk.value_lengths() for chunk in rows["ids"].chunks])
        *full_ranges, (remainder_start, _) = iter_row_ranges(
            lengths_to_offsets(counts), block_ids
        )
        yield from (to_arrays(rows[start:stop]) for start, stop in full_ranges)
        pending = [rows[remainder_start:]]
    yield from map(to_arrays, pending)
