"""Circulant MinHash (Li and Li, 2022) over word shingles, and exact matching of small batches."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from starloom.llm.hashing import GOLDEN_RATIO_64, extend, hash_words, mix64
from starloom.llm.ragged import (
    distinct,
    to_list_array,
    lengths_to_offsets,
    row_sums,
    expand_spans,
)
from starloom.llm.tasks import to_struct_array

SKETCH_SCHEMA = "struct<n_shingles: long, set_digest: binary, bands: array<long>>"

_UNIVERSE_BITS = 21
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their shingles' Jaccard index reaches ``threshold``.

    Words are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than
    ``shingle_words`` yields one shingle, and a text with no words yields none. The number of LSH
    bands is chosen so that the false negative rate at the threshold is at most ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.band_rows) < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and shingles and bands not empty"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = max(1 - self.threshold**self.band_rows, self.miss_chance)
        return math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob))

    def reached(self, intersection, union):
        """Check ``intersection / union >= threshold`` on arrays or columns using integer maths."""
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection * ratio.denominator >= union * ratio.numerator


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words, offsets = hash_words(texts)
    ngrams = [words[:0], words]
    for length in range(2, shingle_words + 1):
        ngrams.append(extend(ngrams[-1][:-1], words[length - 1 :]))
    sets = []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        length = min(shingle_words, stop - start)
        sets.append(distinct(ngrams[length][start : stop - length + 1]))
    return sets


class CirculantMinHash:
    """Computes MinHash signatures from two permutations instead of one per coordinate.

    The first permutation randomises a set's positions in the universe. Coordinate ``k`` is the
    minimum, over those positions, of the second permutation circularly shifted by ``k``. An
    element's values under all shifts therefore form a contiguous slice of that permutation.
    """

    def __init__(self, similarity: SimilarityConfig):
        self._similarity = similarity
        num_hashes = similarity.bands * similarity.band_rows
        self.scatter, self.permutation = (
            np.random.RandomState(seed)
            .permutation(1 << _UNIVERSE_BITS)
            .astype(np.uint32)
            for seed in (1, 2)
        )
        wrapped = np.concatenate([self.permutation, self.permutation[: num_hashes - 1]])
        self._shifts = np.lib.stride_tricks.sliding_window_view(wrapped, num_hashes)
        self._multipliers = (
            mix64(np.arange(num_hashes, dtype=np.uint64) + GOLDEN_RATIO_64) | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self.scatter[shingles >> 64 - _UNIVERSE_BITS]
        min_hashes = np.full(self._shifts.shape[1], 1 << _UNIVERSE_BITS, np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            batch = self._shifts[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, batch.min(axis=0), out=min_hashes)
        return min_hashes

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text: shingle count, set digest and band keys."""
        sets = build_shingle_sets(texts, self._similarity.shingle_words)
        signatures = np.array(list(map(self.signature, sets))) + 1
        bands = (
            (signatures * self._multipliers)
            .reshape(-1, self._similarity.band_rows)
            .sum(axis=1)
        )
        offsets = np.arange(len(sets) + 1) * self._similarity.bands
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            set_digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            bands=to_list_array(bands.view(np.int64), offsets),
        )


def merge_similar_groups(
    texts: pa.Array,
    bands: np.ndarray,
    groups: np.ndarray,
    num_probes: int,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Merge the ``groups`` of rows that share a band and meet the exact Jaccard threshold.

    The first ``num_probes`` rows are compared with the remaining rows; if it is 0, each row is
    compared with all later ones. Pairs already in the same group are skipped, and a merged group
    takes the group id of its first row.
    """
    sets = build_shingle_sets(texts, similarity.shingle_words)
    sizes = np.array(list(map(len, sets)))
    offsets = lengths_to_offsets(sizes)
    groups = groups.copy()
    shingle_ids = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    last_seen_row = np.full(len(shingle_ids), -1, np.int32)
    for row in range(num_probes or len(sets) - 1):
        start = num_probes or row + 1
        is_candidate = (bands[start:] == bands[row]).any(axis=1) & (
            groups[start:] != groups[row]
        )
        candidates = start + np.flatnonzero(is_candidate)
        if len(candidates):
            last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    shingle_ids[expand_spans(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            overlap = row_sums(is_shared, lengths_to_offsets(sizes[candidates]))
            matches = candidates[
                similarity.reached(overlap, sizes[row] + sizes[candidates] - overlap)
            ]
            merge_mask = (groups[:, None] == groups[[row, *matches]]).any(axis=1)
            groups[merge_mask] = groups[merge_mask.argmax()]
    return groups
