"""Vectorised 64-bit hashing of words and word sequences over a slice of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starloom.llm.ragged import get_byte_buffers, lengths_to_offsets, expand_spans

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
NOT_SPACE = ~byte_class(b" \t\n\v\f\r")
# ASCII letters and digits, plus all bytes of non-ASCII characters.
WORD_BYTES = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class WordHashes(NamedTuple):
    """A flat array of word hashes and the offsets that delimit each text's words."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte position, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of true values, splitting runs at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans of any positive length, eight bytes at a time."""
    chunks = sliding_uint64(data)
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunks = (lengths[long_spans] - 1) // 8
        pos = 8 * expand_spans(np.ones_like(extra_chunks), extra_chunks)
        span = np.repeat(long_spans, extra_chunks)
        chunk = (
            chunks[starts[span] + pos]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span] - pos, 8)]
        )
        chunk_hashes = mix64(mix64(chunk) + pos.astype(np.uint64))
        hashes[long_spans] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
    return hashes


def hash_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> WordHashes:
    """Hash the runs of ``word_bytes`` in each text, lowercasing ASCII letters first."""
    data, offsets = get_byte_buffers(texts)
    starts, lengths = find_runs(word_bytes.take(data), offsets)
    hashes = hash_spans(LOWER_CASE.take(data), starts, lengths)
    return WordHashes(hashes, np.searchsorted(starts, offsets))


def extend(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one word to each sequence."""
    return mix64(sequence_hashes * GOLDEN_RATIO_64 + word_hashes)


class SpanHashes:
    """Computes a position-independent hash of any span of a hash sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), GOLDEN_RATIO_64).cumprod(),
            out=self._prefix[1:],
        )
        self._unshift = np.full(
            len(values), pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._prefix[starts + lengths] - self._prefix[starts]) * self._unshift[
            starts
        ]
