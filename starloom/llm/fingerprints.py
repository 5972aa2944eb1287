"""Document fingerprints from prefix polynomial hashes (Karp and Rabin, 1987).

A text's prefix array stores the hash of each of its prefixes. Any span's hash can be derived from
two entries, so spans are compared in constant time, and the longest common extension of two
positions is found by binary search. Three moduli give 93 bits: equal spans always compare equal,
and the collision probability is negligible at corpus scale. The hash is not cryptographic.

These are column functions: they need no shuffle, read only their input columns, and process each
row independently, including duplicates. Null text is treated as empty. Positions are zero-based
code point offsets.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from starloom.llm.characters import to_code_points
from starloom.llm.ragged import SLICE_BYTES, get_byte_buffers, iter_row_ranges
from starloom.llm.tasks import clean_text, map_texts, to_struct_array

# The three largest primes below 2**31, and an arbitrary base for each.
MODULI = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (911_382_323, 972_663_749, 1_103_515_245)

_MODULI = np.array(MODULI, np.uint64)[:, None]
_COMPARISON_SCHEMA = (
    "struct<left_fingerprint: string, right_fingerprint: string,"
    " common_prefix: long, common_suffix: long, likeness: double>"
)


def fingerprint(text: Column | str) -> Column:
    """Return a deterministic 32-digit hex fingerprint: the length, then one hash per modulus."""

    def make_hasher():
        powers = _PowerTable()
        return lambda texts: _PrefixHashes(texts, powers).fingerprints()

    return map_texts(text, make_hasher, "string")


def compare_texts(left: Column | str, right: Column | str) -> Column:
    """Return a struct of both fingerprints, ``common_prefix``, ``common_suffix`` and ``likeness``.

    The suffix does not overlap the prefix. ``likeness`` is the fraction of the longer text that
    they cover: 1 for equal texts (including empty ones), and close to 1 after a single local edit.
    """

    def compare_batch(a: _PrefixHashes, b: _PrefixHashes) -> pa.Array:
        min_len = np.minimum(a.lengths, b.lengths)
        max_len = np.maximum(a.lengths, b.lengths)
        prefix = _search_longest_match(
            min_len, lambda n: a.equal(a.starts, b, b.starts, n)
        )
        suffix = _search_longest_match(
            min_len - prefix, lambda n: a.equal(a.stops - n, b, b.stops - n, n)
        )
        return to_struct_array(
            left_fingerprint=a.fingerprints(),
            right_fingerprint=b.fingerprints(),
            common_prefix=prefix,
            common_suffix=suffix,
            likeness=np.where(
                max_len == 0, 1.0, (prefix + suffix) / np.maximum(max_len, 1)
            ),
        )

    return _map_text_pairs(compare_batch, _COMPARISON_SCHEMA, left, right)


def longest_common_extension(
    left: Column | str, left_start: Column, right: Column | str, right_start: Column
) -> Column:
    """Return the number of consecutive matching code points starting at the given positions.

    The result is 0 if either position is null or out of bounds.
    """

    def compute_extension(
        a: _PrefixHashes, b: _PrefixHashes, i: np.ndarray, j: np.ndarray
    ) -> pa.Array:
        i, j = a.position(i), b.position(j)
        limit = np.minimum(a.stops - i, b.stops - j)
        return pa.array(_search_longest_match(limit, lambda n: a.equal(i, b, j, n)))

    return _map_text_pairs(
        compute_extension, "long", left, right, left_start, right_start
    )


def spans_equal(
    left: Column | str,
    left_start: Column,
    right: Column | str,
    right_start: Column,
    length: Column,
) -> Column:
    """Return whether two spans of ``length`` code points are equal.

    Empty spans are always equal. Otherwise, the result is false if either span is out of bounds or
    the length is null or negative.
    """

    def compare_spans(
        a: _PrefixHashes, b: _PrefixHashes, i, j, n: np.ndarray
    ) -> pa.Array:
        i, j = a.position(i), b.position(j)
        in_bounds = (n >= 0) & (n <= np.minimum(a.stops - i, b.stops - j))
        return pa.array(in_bounds & a.equal(i, b, j, n * in_bounds))

    return _map_text_pairs(
        compare_spans, "boolean", left, right, left_start, right_start, length
    )


class _PowerTable:
    """Cache of the modular powers of each base, extended on demand."""

    def __init__(self):
        self._table = np.ones((len(MODULI), 1), np.uint32)

    def up_to(self, exponent: int) -> np.ndarray:
        while (size := self._table.shape[1]) <= exponent:
            step = np.array(
                [[pow(b, size, m)] for b, m in zip(BASES, MODULI)], np.uint64
            )
            self._table = np.hstack(
                [self._table, (self._table * step % _MODULI).astype(np.uint32)]
            )
        return self._table


class _PrefixHashes:
    """Prefix hash arrays, one per modulus, over a slice of concatenated texts."""

    def __init__(self, texts: pa.Array, powers: _PowerTable):
        code_points, offsets = to_code_points(texts)
        self.starts = offsets[:-1]
        self.stops = offsets[1:]
        self.lengths = np.diff(offsets)
        self._powers = powers.up_to(len(code_points))
        self._prefix = np.zeros((len(MODULI), len(code_points) + 1), np.uint32)
        symbols = code_points + np.uint64(1)
        for prefix, power, modulus in zip(self._prefix, self._powers, MODULI):
            terms = _fast_mod(symbols * power[: len(code_points)], modulus)
            prefix[1:] = _fast_mod(terms.cumsum(), modulus)

    def position(self, text_pos: np.ndarray) -> np.ndarray:
        """Convert text positions to slice positions. Out-of-bounds values map to the text's end."""
        return self.starts + np.where(
            text_pos < 0, self.lengths, np.minimum(text_pos, self.lengths)
        )

    def _shifted_hash(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Return the unnormalised span hashes, each still multiplied by ``base**start``."""
        return (
            self._prefix[:, start + length] + _MODULI - self._prefix[:, start]
        ) % _MODULI

    def equal(self, start, other: "_PrefixHashes", other_start, length) -> np.ndarray:
        self_hash = (
            self._shifted_hash(start, length) * other._powers[:, other_start] % _MODULI
        )
        other_hash = (
            other._shifted_hash(other_start, length) * self._powers[:, start] % _MODULI
        )
        return (self_hash == other_hash).all(axis=0)

    def fingerprints(self) -> pa.Array:
        starts = self.starts.tolist()
        inverse_powers = [
            [pow(b, -start, m) for start in starts] for b, m in zip(BASES, MODULI)
        ]
        shifted = self._shifted_hash(self.starts, self.lengths)
        hashes = (shifted * np.array(inverse_powers, np.uint64) % _MODULI).tolist()
        rows = zip(self.lengths.tolist(), *hashes)
        return pa.array(
            ["".join(f"{part:08x}" for part in row) for row in rows], pa.string()
        )


def _fast_mod(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute ``values % modulus`` in place. NumPy vectorises division by a constant, not ``%``."""
    values -= values // modulus * modulus
    return values


def _search_longest_match(
    limit: np.ndarray, match_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Find each row's longest matching length, up to ``limit``, by vectorised binary search."""
    low, high = np.zeros_like(limit), limit
    while (low < high).any():
        mid = (low + high + 1) // 2
        is_match = match_fn(mid)
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid - 1)
    return low


def _map_text_pairs(
    func: Callable[..., pa.Array], return_type: str, left, right, *int_cols
) -> Column:
    """Apply ``func`` to the prefix hashes of two text columns, plus any integer columns."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        powers = _PowerTable()
        for a, b, *int_arrays in batches:
            for start, stop in iter_row_ranges(
                get_byte_buffers(a)[1] + get_byte_buffers(b)[1], 2 * SLICE_BYTES
            ):
                hashes = (_PrefixHashes(texts[start:stop], powers) for texts in (a, b))
                yield func(
                    *hashes, *(array[start:stop].to_numpy() for array in int_arrays)
                )

    long_cols = (coalesce(col.cast("long"), lit(-1)) for col in int_cols)
    return arrow_udf(process_batches, return_type)(
        clean_text(left), clean_text(right), *long_cols
    )
