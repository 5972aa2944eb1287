"""A text quality classifier trained with positive-unlabelled (PU) learning.

Each text maps to one cell of a fixed grid by binning a few whole-text statistics. Spark counts the
positive and unlabelled texts per cell. Training needs only these counts, so the risk covers every
document while the model is fitted in bounded memory:

1. Best-bin estimation (Garg et al., 2021) gives the class prior: the share of good unlabelled texts.
2. A linear model minimises the non-negative unbiased risk (Kiryo et al., 2017) under that prior.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from starloom.llm.characters import (
    CharacterTables,
    CharacterClass,
    to_code_points,
    lookup_code_points,
)
from starloom.llm.hashing import WORD_BYTES, extend, hash_words
from starloom.llm.linear import minimise, sigmoid
from starloom.llm.ragged import distinct, offsets_to_row_indices
from starloom.llm.tasks import map_texts

# For each feature, the inclusive lower edge of every bin after the first.
FEATURE_BIN_EDGES = {
    "capitals_per_letter": (0.15, 0.3, 0.5, 0.8),
    "symbols_per_word": (0.1, 0.25, 0.5, 0.8),
    "digits_per_character": (0.1, 0.3),
    "doubled_words": (0.1, 0.2, 0.35, 0.6),
    "repeated_word_pairs": (0.2, 0.4, 0.6, 0.75, 0.9),
    "words_per_distinct_word": (2, 4, 8, 16),
    "letters_per_word": (3, 8, 12),
    "words": (1, 10, 50),
}
_GRID_SHAPE = tuple(len(edges) + 1 for edges in FEATURE_BIN_EDGES.values())


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per bin edge, a bias and the estimated class prior."""

    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, higher for better text. Null is scored as empty text.

        Each row is scored independently from ``text`` alone, so no shuffle is needed.
        """

        def make_scorer():
            tables = CharacterTables()
            return lambda texts: pa.array(
                sigmoid(
                    _build_design_matrix(_compute_cell_ids(texts, tables))
                    @ self.weights
                )
            )

        return map_texts(text, make_scorer, "double")


def fit_quality(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    l2: float = 1e-4,
) -> QualityModel:
    """Fit a model on the ``text`` of all rows of both DataFrames; other columns are ignored.

    The positives should be representative of the good unlabelled texts. Null texts are treated as
    empty, and rows are not deduplicated. If either DataFrame is empty, there is no evidence against
    any text: every score is 0.5 and the prior is 1.
    """
    cells = positives.select(_cell_id_column("text"), lit(True).alias("trusted"))
    cells = cells.union(unlabelled.select(_cell_id_column("text"), lit(False)))
    counts = cells.groupBy("cell").agg(count_if("trusted"), count_if(~col("trusted")))
    return _fit_from_counts(counts, prior, l2)


def fit_quality_by_id(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float | None = None,
    l2: float = 1e-4,
) -> QualityModel:
    """Fit like ``fit_quality``, with all ``docs`` unlabelled and those in ``positive_ids`` positive.

    The texts are read once, and only their cell ids enter the join on ``doc_id``.
    """
    labels = positive_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    cells = docs.select("doc_id", _cell_id_column("text")).join(
        labels, "doc_id", "left"
    )
    return _fit_from_counts(
        cells.groupBy("cell").agg(count("trusted"), count("*")), prior, l2
    )


def _cell_id_column(text: Column | str) -> Column:
    def make_cell_mapper():
        tables = CharacterTables()
        return lambda texts: pa.array(_compute_cell_ids(texts, tables))

    return map_texts(text, make_cell_mapper, "long").alias("cell")


def _fit_from_counts(counts: DataFrame, prior: float | None, l2: float) -> QualityModel:
    cell_ids, n_positive, n_unlabelled = (
        np.array(column) for column in counts.toArrow().sort_by("cell")
    )
    design = _build_design_matrix(cell_ids)
    if not (n_positive.any() and n_unlabelled.any()):
        return QualityModel(np.zeros(design.shape[1]), 1.0)
    if prior is None:
        prior = estimate_prior(design, n_positive, n_unlabelled, l2)
    return QualityModel(
        minimise_risk(design, n_positive, n_unlabelled, prior, l2), prior
    )


def estimate_prior(
    design: np.ndarray, n_positive: np.ndarray, n_unlabelled: np.ndarray, l2: float
) -> float:
    """Estimate the share of positives among unlabelled texts from the counts per ``design`` row.

    Cells are ranked by a positive-versus-unlabelled classifier. The top cells are assumed to hold no
    negatives, so their unlabelled share divided by their positive share is the prior. The cutoff
    minimises the upper confidence bound of that ratio.
    """
    positive = n_positive / n_positive.sum()
    unlabelled = n_unlabelled / n_unlabelled.sum()

    def gradient(weights: np.ndarray) -> np.ndarray:
        probability = sigmoid(design @ weights)
        return (
            unlabelled * probability - positive * (1 - probability)
        ) @ design + l2 * weights

    rank_order = np.argsort(
        -(design @ minimise(gradient, design.shape[1])), kind="stable"
    )
    positive_share, unlabelled_share = (
        s[rank_order].cumsum() for s in (positive, unlabelled)
    )
    error_margin = n_positive.sum() ** -0.5 + n_unlabelled.sum() ** -0.5
    cutoff = np.argmax(positive_share / (unlabelled_share + error_margin))
    return min(1.0, float(unlabelled_share[cutoff] / positive_share[cutoff]))


def minimise_risk(
    design: np.ndarray,
    n_positive: np.ndarray,
    n_unlabelled: np.ndarray,
    prior: float,
    l2: float,
) -> np.ndarray:
    """Minimise ``prior * P[loss+] + max(0, U[loss-] - prior * P[loss-])`` for the logistic loss."""
    positive = prior * n_positive / n_positive.sum()
    unlabelled = n_unlabelled / n_unlabelled.sum()

    def gradient(weights: np.ndarray) -> np.ndarray:
        margins = design @ weights
        margin_grads = -positive * sigmoid(-margins)
        if (unlabelled - positive) @ np.logaddexp(0, margins) > 0:
            margin_grads += (unlabelled - positive) * sigmoid(margins)
        return margin_grads @ design + l2 * weights

    return minimise(gradient, design.shape[1])


def _build_design_matrix(cell_ids: np.ndarray) -> np.ndarray:
    """Encode each cell as cumulative bin indicators for every feature, plus a bias column."""
    bins = np.unravel_index(cell_ids, _GRID_SHAPE)
    indicators = [
        bin_ids[:, None] >= np.arange(1, n_bins)
        for bin_ids, n_bins in zip(bins, _GRID_SHAPE)
    ]
    return np.hstack([*indicators, np.ones((len(cell_ids), 1))])


def _compute_cell_ids(texts: pa.Array, tables: CharacterTables) -> np.ndarray:
    features = _compute_text_statistics(texts, tables)
    bins = [
        np.searchsorted(edges, features[name], "right")
        for name, edges in FEATURE_BIN_EDGES.items()
    ]
    return np.ravel_multi_index(bins, _GRID_SHAPE)


def _compute_text_statistics(
    texts: pa.Array, tables: CharacterTables
) -> dict[str, np.ndarray]:
    code_points, offsets = to_code_points(texts)
    flat_indices = offsets_to_row_indices(offsets) * len(
        CharacterClass
    ) + lookup_code_points(tables.kind, code_points)
    class_counts = (
        np.bincount(flat_indices, minlength=len(texts) * len(CharacterClass))
        .reshape(-1, len(CharacterClass))
        .T
    )
    n_letters = (
        class_counts[CharacterClass.LETTER] + class_counts[CharacterClass.CAPITAL]
    )

    hashes, word_offsets = hash_words(texts, WORD_BYTES)
    n_words = np.diff(word_offsets)
    word_rows = offsets_to_row_indices(word_offsets)
    bigram_ends = np.flatnonzero(word_rows[1:] == word_rows[:-1]) + 1
    n_doubled = np.bincount(
        word_rows[bigram_ends],
        hashes[bigram_ends] == hashes[bigram_ends - 1],
        len(texts),
    )
    row_bits = len(texts).bit_length()

    def count_distinct_per_text(
        values: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        packed_keys = distinct(values.view(np.int64) << row_bits | row_indices)
        return np.bincount(packed_keys & (1 << row_bits) - 1, minlength=len(texts))

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    n_bigrams = np.maximum(n_words - 1, 0)
    n_distinct_bigrams = count_distinct_per_text(
        extend(hashes[bigram_ends - 1], hashes[bigram_ends]), word_rows[bigram_ends]
    )
    return {
        "capitals_per_letter": safe_divide(
            class_counts[CharacterClass.CAPITAL], n_letters
        ),
        "symbols_per_word": safe_divide(
            class_counts[CharacterClass.SYMBOL]
            + class_counts[CharacterClass.UNIT_SIGN],
            n_words,
        ),
        "digits_per_character": safe_divide(
            class_counts[CharacterClass.DIGIT], np.diff(offsets)
        ),
        "doubled_words": safe_divide(n_doubled, n_words),
        "repeated_word_pairs": safe_divide(n_bigrams - n_distinct_bigrams, n_bigrams),
        "words_per_distinct_word": safe_divide(
            n_words, count_distinct_per_text(hashes, word_rows)
        ),
        "letters_per_word": safe_divide(n_letters, n_words),
        "words": n_words,
    }
