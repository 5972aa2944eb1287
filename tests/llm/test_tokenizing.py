"""Test BPE encoding, decoding and token counting against the reference tokenizer libraries."""

import hashlib
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm import merging, queries
from starloom.llm.bpe import BpeTokenizer
from starloom.llm.pieces import PieceCache, resolve_tokenizer_path
from starloom.llm.token_counts import TokenCounter
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan, read_input, sample_folder


def make_fuzz_texts(count: int) -> list[str]:
    """Generate fuzz inputs by mixing substrings of the edge-case texts with random characters."""
    rng = random.Random(1)
    source = "".join(EDGE_CASE_TEXTS[1:-2])

    def random_fragment() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(15)] + chr(
            rng.randrange(0x3000)
        ) * (start % 2)

    return ["".join(random_fragment() for _ in range(12)) for _ in range(count)]


TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *make_fuzz_texts(1500),
    make_random_text(1, 400_000),
    make_random_text(2, 9000).replace(" ", ""),
]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, vocabulary):
    tokenizer_path = resolve_tokenizer_path(vocabulary)
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path))
    bpe = BpeTokenizer(tokenizer_path)
    encoded_df = with_conflicting_columns(
        make_documents_df(spark, TEXTS), "ids"
    ).withColumn("ids", bpe.encode("text"))
    actual = by_id(encoded_df.select("doc_id", "ids", bpe.decode("ids")))
    for n, text in enumerate(TEXTS):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        assert actual[n] == (
            ids,
            reference_tokenizer.decode(ids, skip_special_tokens=False),
        ), repr(text)[:99]


def test_decode_skips_null_and_out_of_range_ids(spark):
    rows = [(0, None), (1, []), (2, [320, None, -5, 10**6, 49407])]
    df = spark.createDataFrame(rows, "id long, ids array<int>")
    decoded_df = df.select(
        "id", BpeTokenizer(resolve_tokenizer_path(queries.BPE_VOCABULARY)).decode("ids")
    )
    assert by_id(decoded_df) == {0: "", 1: "", 2: "a</w> <|endoftext|>"}


def test_rejects_unsupported_tokenizer_options(tmp_path):
    config = json.loads(
        resolve_tokenizer_path(queries.BPE_VOCABULARY).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeTokenizer(tmp_path / "other.json")


TOKEN_PART_STRATEGY = st.text("ab", min_size=1, max_size=3)


@given(
    st.text("ab", min_size=1),
    st.dictionaries(
        st.tuples(TOKEN_PART_STRATEGY, TOKEN_PART_STRATEGY), st.integers(0, 4)
    ),
)
def test_long_word_heap_merge_matches_short_word_merge(word, ranks):
    heap_result = merging._merge_long_word(list(word), ranks.get)
    assert heap_result == merging.merge_word(list(word), ranks.get)


def test_full_cache_evicts_entries_and_returns_correct_results():
    cache = PieceCache(lambda pieces: list(map(len, pieces)), capacity=8)
    for num_pieces in range(1, 100):
        pieces = pa.array([b"x" * length for length in range(num_pieces)])
        assert cache(pieces) == list(range(num_pieces))
        assert len(cache._known) <= 8


def test_token_counts_match_reference_tokenizer(spark):
    tokenizer_path = resolve_tokenizer_path(queries.PIECE_MODEL)
    reference_tokenizer = SentencePieceProcessor(model_file=str(tokenizer_path))
    docs = with_conflicting_columns(make_documents_df(spark, TEXTS), "n_tokens")
    actual = by_id(docs.select("doc_id", TokenCounter(tokenizer_path).count("text")))
    assert actual == {
        n: len(reference_tokenizer.encode(text or "")) for n, text in enumerate(TEXTS)
    }


def test_in_vocabulary_pre_tokens_are_counted_without_merging():
    counter = TokenCounter(resolve_tokenizer_path(queries.PIECE_MODEL))
    merge_calls = []
    counter._merged_count = lambda pre_token: merge_calls.append(pre_token) or 3
    assert counter._counter()(
        pa.array(["The house, and the badefigo."])
    ).to_pylist() == [9]
    assert merge_calls == [" badefigo"]


def test_sample_corpus_is_encoded_and_counted_without_a_shuffle(spark):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    folder = sample_folder("sf0.001")
    bpe_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.BPE_VOCABULARY))
    )
    sp_tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.PIECE_MODEL))
    )
    results = queries.bpe_round_trip(spark, folder), queries.compute_token_counts(
        spark, folder
    )
    assert all("Exchange" not in get_query_plan(result) for result in results)
    encoded_by_id, counts_by_id = map(by_id, results)
    for row in read_input(folder, "documents"):
        ids = bpe_tokenizer.encode(row["text"]).ids
        token_count = len(sp_tokenizer.encode(row["text"]))
        digests = sha256_hex(" ".join(map(str, ids))), sha256_hex(
            bpe_tokenizer.decode(ids, False)
        )
        assert encoded_by_id[row["doc_id"]] == (len(ids), *digests)
        assert counts_by_id[row["doc_id"]] == (
            len(row["text"].encode()),
            token_count,
            token_count > 4096,
        )


def test_empty_input_returns_no_tokens(spark):
    counter = TokenCounter(resolve_tokenizer_path(queries.PIECE_MODEL))
    empty_df = make_documents_df(spark, [])
    assert empty_df.select(counter.count("text")).collect() == []
    assert queries.encode_and_decode(empty_df).collect() == []
