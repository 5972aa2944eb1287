"""BPE encoding and decoding with a vocabulary in the JSON format of the tokenizers library.

Merges are implemented here using a contiguous rank array per word. Only normalization and
pre-tokenization are delegated to the library, so character classification uses its Unicode tables.

These are column functions: they require no shuffle, read only their input column, and process each
row independently, including duplicates. They do not truncate, pad or insert special tokens.
"""

import json
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from starloom.llm.merging import merge_word
from starloom.llm.pieces import MAX_CACHED_PIECES, PiecewiseEncoder
from starloom.llm.ragged import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    iter_row_ranges,
)
from starloom.llm.tasks import map_texts, to_struct_array

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class BpeTokenizer:
    """A BPE tokenizer. Raises ``ValueError`` if its config uses unsupported options."""

    def __init__(self, path: str | Path):
        self._source = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._source)
        if unsupported := _find_unsupported_features(config):
            raise ValueError(
                f"{path} needs what is not implemented: {', '.join(unsupported)}"
            )
        self._speller = _Decoder(config)

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids.

        Null or empty text produces an empty array. Special tokens in the text map to their ids.
        """
        source = self._source
        return map_texts(text, lambda: _Encoder(source), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        Null input produces an empty string, and unknown ids are skipped. If the config has no
        decoder, tokens are joined with spaces.
        """
        decoder = self._speller

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in batches:
                offsets = lengths_to_offsets(
                    rows.value_lengths().fill_null(0).to_numpy()
                )
                for start, stop in iter_row_ranges(offsets, SLICE_BYTES):
                    yield decoder(rows[start:stop])

        return arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single Python worker, returning ``ids`` and ``decoded``."""
        source, decoder = self._source, self._speller

        def make_round_trip_fn():
            encoder = _Encoder(source)
            return lambda texts: to_struct_array(
                ids=(ids := encoder(texts)), decoded=decoder(ids)
            )

        return map_texts(
            text, make_round_trip_fn, "struct<ids: array<int>, decoded: string>"
        )


class _Encoder:
    def __init__(self, source: str):
        config = json.loads(source)
        model = config["model"]
        empty_vocab_config = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab_config))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._word_end = model["end_of_word_suffix"] or ""
        self._ids = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_patterns = map(
            re.escape, sorted(self._added, key=len, reverse=True)
        )
        self._around_added = re.compile(f"({'|'.join(added_token_patterns) or '(?!)'})")
        self._encode = PiecewiseEncoder(
            config,
            lambda pieces: list(map(self._piece_ids, pieces)),
            MAX_CACHED_PIECES // 2,
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return to_list_array(*self._encode(texts))

    def _piece_ids(self, piece: str) -> bytes:
        ids = array("i")
        for segment in self._around_added.split(piece):
            if segment in self._added:
                ids.append(self._added[segment])
                continue
            for word, _ in self._split(self._normalize(segment)):
                symbols = list(word)
                symbols[-1] += self._word_end
                known_symbols = [symbol for symbol in symbols if symbol in self._ids]
                ids.extend(
                    map(self._ids.get, merge_word(known_symbols, self._ranks.get))
                )
        return ids.tobytes()


class _Decoder:
    def __init__(self, config: dict):
        tokens = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
        char_to_byte = _byte_level_alphabet() if config["decoder"] else {}

        def token_to_bytes(token: str) -> bytes:
            is_byte_level = char_to_byte.keys() >= set(token)
            return (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )

        table = [
            token_to_bytes(tokens[i]) if i in tokens else None
            for i in range(max(tokens) + 1)
        ]
        self._table = pa.array(table, pa.binary())
        self._separator = b"" if config["decoder"] else b" "

    def __call__(self, rows: pa.Array) -> pa.Array:
        ids = rows.flatten().fill_null(-1).to_numpy()
        tokens = self._table.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._table)))
        )
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _find_unsupported_features(config: dict) -> list[str]:
    model = config["model"]
    added = config["added_tokens"]
    decoder = config["decoder"]
    feature_checks = {
        f"a {model['type']} model": model["type"] != "BPE",
        "encoding without a pre-tokenizer": not config["pre_tokenizer"],
        "a decoder other than ByteLevel": decoder and decoder["type"] != "ByteLevel",
        **{option: model.get(option) for option in _UNSUPPORTED_OPTIONS},
        **{
            option: any(token[option] for token in added)
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        },
    }
    return [feature for feature, is_used in feature_checks.items() if is_used]


def _byte_level_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping for byte-level BPE.

    Visible Latin-1 characters map to their own byte value. The remaining bytes are assigned
    consecutive code points starting at U+0100.
    """
    visible_chars = {
        chr(byte): byte for byte in range(33, 256) if chr(byte).isprintable()
    }
    remaining_bytes = (byte for byte in range(256) if chr(byte) not in visible_chars)
    return visible_chars | {
        chr(256 + i): byte for i, byte in enumerate(remaining_bytes)
    }
