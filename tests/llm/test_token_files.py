import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import queries, range_coder
from starloom.llm.pieces import resolve_tokenizer_path
from starloom.llm.token_files import (
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import read_input, sample_folder
from tests.support import settings as spark_settings

RNG = np.random.default_rng(1)


def bits_per_id(ids: np.ndarray, alphabet_size: int) -> float:
    payload = range_coder.compress(ids, alphabet_size)
    assert np.array_equal(range_coder.decompress(payload, len(ids), alphabet_size), ids)
    return 8 * len(payload) / max(len(ids), 1)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 999), max_size=30), st.integers(1, 60)
)
def test_range_coder_round_trips_arbitrary_ids(ids, repeats):
    bits_per_id(np.array(ids * repeats, np.int32), 1000)


@pytest.mark.parametrize("alphabet", [1, 2, range_coder.MAX_ALPHABET])
def test_range_coder_round_trips_min_and_max_alphabet_sizes(alphabet):
    assert (
        bits_per_id(RNG.integers(0, alphabet, 200_001), alphabet)
        < np.log2(alphabet) + 1
    )


def test_each_context_order_improves_compression():
    skewed_ids = RNG.choice(1000, 200_000, p=[0.9, *[0.1 / 999] * 999])
    assert bits_per_id(skewed_ids, 1000) < 1.8
    cyclic_ids = np.tile(RNG.permutation(1000), 200)
    assert bits_per_id(cyclic_ids, 1000) < 0.5
    # Every ID has many successors here, but nearly every bigram has just one.
    assert bits_per_id(np.tile(RNG.integers(0, 256, 4000), 50), 256) < 1.5


@pytest.mark.parametrize("place", [0, 5, 20, -6, -1])
def test_rejects_corrupted_block(place):
    block = bytearray(pack_block(pa.array([1, 2]), pa.array([[5, 6, 2], [2]]), 10))
    # Deliberately flip one bit to simulate corruption.
    block[place] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        unpack_block(bytes(block))


def test_edge_case_documents_round_trip_in_order_across_shards_and_blocks(
    spark, tmp_path
):
    tokenizer_path = resolve_tokenizer_path(queries.BPE_VOCABULARY)
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path))
    rows = [(n * 7919 % 101 - 50, text) for n, text in enumerate(EDGE_CASE_TEXTS * 4)]
    rows += [
        (None, "no id"),
        (-(2**63), "least"),
        (2**63 - 1, make_random_text(1, 400_000)),
        *[(77, "x")] * 2,
    ]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        docs = with_conflicting_columns(
            make_documents_df(spark, rows), "ids", "shard", "start"
        )
        write_token_files(
            docs, str(tmp_path / "tokens"), tokenizer_path, end_id=2, block_ids=500
        )
    blocks_df = spark.read.parquet(str(tmp_path / "tokens"))
    assert blocks_df.count() > blocks_df.select("shard").distinct().count() > 1

    stored_rows = (
        read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    )
    offset = 0
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    for (doc_id, text), actual in zip(rows, stored_rows, strict=True):
        ids = [*reference_tokenizer.encode(text or "").ids, 2]
        assert actual == (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        offset += len(ids)


def test_sample_corpus_index_matches_reference_tokenizer(spark):
    folder, offset = sample_folder("sf0.001"), 0
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.BPE_VOCABULARY))
    )
    actual = by_id(queries.build_token_file_index(spark, folder))
    for row in sorted(read_input(folder, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*reference_tokenizer.encode(row["text"]).ids, 2], "<u4")
        assert actual[row["doc_id"]] == (offset, len(ids), zlib.crc32(ids))
        offset += len(ids)


def test_empty_input_round_trips(spark, tmp_path):
    output_path = str(tmp_path / "tokens")
    write_token_files(
        make_documents_df(spark, []),
        output_path,
        resolve_tokenizer_path(queries.BPE_VOCABULARY),
        2,
    )
    assert read_token_files(spark, output_path).collect() == []
