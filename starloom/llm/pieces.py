"""Split texts into pieces that a tokenizer encodes independently, and encode each only once."""

import os
import re
import unicodedata
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from starloom.llm.hashing import NOT_SPACE, byte_class, find_runs
from starloom.llm.ragged import (
    to_binary_array,
    get_byte_buffers,
    lengths_to_offsets,
    expand_spans,
)

# Larger than the default slice size, because each distinct piece is looked up once per slice.
PIECE_SLICE_BYTES = 1 << 21
MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_LENGTH = 64

# The split pattern of word-level BPE vocabularies: contractions, letters, a digit, other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer config steps that are known never to use context across whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)

_LETTER = byte_class(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_TRAILING_PUNCTUATION = byte_class(b".,;:!?")
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# The code points that byte-level vocabularies use for unprintable bytes.
_REMAPPED_BYTES = {
    byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class PieceCache:
    """Bounded cache for the results of an expensive per-piece computation."""

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence],
        capacity: int = MAX_CACHED_PIECES,
    ):
        self._compute, self._capacity = compute, capacity
        self._known: dict[bytes, object] = {}

    def __call__(self, distinct_pieces: pa.Array) -> list:
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, pieces))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        computed = self._compute([pieces[index].decode() for index in miss_indices])
        for index, value in zip(miss_indices, computed):
            values[index] = value
            if len(pieces[index]) <= MAX_CACHED_PIECE_LENGTH:
                self._known[pieces[index]] = value
        if len(self._known) > self._capacity:
            # Evict the newest entries: pieces seen early tend to be the most frequent.
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        return values


class PiecewiseEncoder:
    """Text encoder that encodes each distinct piece only once.

    The pieces are words if the tokenizer's ``config`` shows that words are encoded independently,
    and whole texts otherwise. ``encode`` returns each piece's ids as packed 32-bit integers.
    """

    def __init__(
        self,
        config: dict,
        encode: Callable[[list[str]], list[bytes]],
        cache_size: int = MAX_CACHED_PIECES,
    ):
        self._cut = _split_words if _encodes_word_by_word(config) else _texts_as_pieces
        self._cache = PieceCache(encode, cache_size)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        pieces, piece_offsets = self._cut(texts)
        dict_encoded = pieces.dictionary_encode()
        packed, byte_offsets = get_byte_buffers(
            pa.array(self._cache(dict_encoded.dictionary), pa.large_binary())
        )
        indices = dict_encoded.indices.to_numpy()
        offsets = byte_offsets // 4
        lengths = np.diff(offsets)[indices]
        ids = packed.view(np.int32)[expand_spans(offsets[indices], lengths)]
        return ids, lengths_to_offsets(lengths)[piece_offsets]


def build_word_normalizer(config: dict) -> Callable[[str], str | None]:
    """Build a function that normalizes a word of Latin-1 letters to the tokenizer model's input.

    It returns None for other pieces, and for all pieces unless ``config`` shows words are not split.
    """
    post_split_steps = _steps(config["pre_tokenizer"], "pretokenizers")[1:]
    added_tokens = (
        unicodedata.normalize("NFC", token["content"])
        for token in config["added_tokens"]
    )
    preserves_words = (
        _encodes_word_by_word(config)
        and [step.get("add_prefix_space") for step in post_split_steps] == [False]
        and not any(map(str.isalpha, added_tokens))
    )
    lowercase = {"type": "Lowercase"} in _steps(config["normalizer"], "normalizers")

    def normalize_word(piece: str) -> str | None:
        if not (preserves_words and _PLAIN_WORD.fullmatch(piece)):
            return None
        word = piece.lower() if lowercase else piece
        return (
            word
            if word.isascii()
            else word.encode().decode("latin-1").translate(_REMAPPED_BYTES)
        )

    return normalize_word


def _steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _encodes_word_by_word(config: dict) -> bool:
    pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
    added_tokens = pa.array(
        [token["content"] for token in config["added_tokens"]], pa.string()
    )
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in _steps(config["normalizer"], "normalizers")
        )
        and pre_tokenizers[:1] == [_WORD_SPLIT]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and _split_words(added_tokens)[0] == added_tokens.cast(pa.binary())
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, which is dropped, and between a letter and trailing punctuation."""
    data, offsets = get_byte_buffers(texts)
    punct_indices = np.flatnonzero(_TRAILING_PUNCTUATION.take(data))
    non_space = NOT_SPACE.take(data)
    starts, lengths = find_runs(
        non_space,
        np.concatenate([offsets, punct_indices[_LETTER[data[punct_indices - 1]]]]),
    )
    return to_binary_array(
        data[non_space], lengths_to_offsets(lengths)
    ), np.searchsorted(starts, offsets)


def _texts_as_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return texts.cast(pa.binary()), np.arange(len(texts) + 1)
