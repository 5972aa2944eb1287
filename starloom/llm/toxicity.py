"""A toxicity classifier: a linear model over character n-grams with naive Bayes scaling.

Each n-gram feature is ``log2(1 + count)``, scaled by the n-gram's log-count ratio between toxic
and clean texts (Wang and Manning, 2012). N-grams are taken from a single lowercased word and its
surrounding spaces, so they match a stem regardless of suffix. A word's last letter is only included
with its trailing space, which distinguishes the bare stem. Counts are not normalized by text
length, so a few insults carry the same weight in a long text as in a short one.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    col,
    count_if,
    lit,
    log,
    md5,
    when,
    xxhash64,
)

from starloom.llm.characters import (
    CharacterTables,
    CharacterClass,
    to_code_points,
    lookup_code_points,
)
from starloom.llm.hashing import GOLDEN_RATIO_64, mix64
from starloom.llm.linear import minimise, sigmoid
from starloom.llm.ragged import (
    distinct,
    run_start_mask,
    to_list_array,
    offsets_to_row_indices,
    iter_text_slices,
)
from starloom.llm.tasks import clean_text, map_texts, cache_per_worker, to_struct_array
from starloom.scratch import materialize

NGRAM_LENGTHS = range(3, 9)
# Minimum G-test statistic against the label for an n-gram to be selected as a feature.
MIN_EVIDENCE = 10.0

# Hash bits used for an n-gram key. The remaining bits of a long hold the row index within a slice.
_KEY_BITS = 43
_TEXT_BITS = 63 - _KEY_BITS
_FILTER_BITS = 19


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the sorted keys of the selected n-grams, their scaled weights, and a bias."""

    grams: np.ndarray
    effects: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 (clean) to 1 (toxic). Null or empty text uses only the bias.

        This needs no shuffle, reads no other column, and processes each row independently.
        """

        def make_scorer():
            counter = _NgramCounter(self.grams)

            def score_batch(texts: pa.Array) -> pa.Array:
                rows, features, values = counter(texts)
                margins = np.bincount(rows, values * self.effects[features], len(texts))
                return pa.array(sigmoid(margins + self.bias))

            return score_batch

        return map_texts(text, make_scorer, "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 2048,
    l1: float = 0.05,
    l2: float = 10.0,
) -> ToxicityModel:
    """Fit a model on the ``text`` of docs whose ``doc_id`` has a ``toxic`` label (0 or 1).

    Training uses the ``max_examples`` labels with the smallest id hashes and the ``max_features``
    most informative n-grams. The product of the two limits bounds memory usage.

    Null ids, null labels and other columns are ignored; null text is treated as empty. Examples are
    deduplicated by id and by text, and are toxic if any of their labels is. With no examples, the
    model classifies nothing as toxic.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    num_toxic, num_clean = examples.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    ngrams, ratios = _select_ngram_features(
        examples, num_toxic, num_clean, max_features
    )

    def make_featurizer():
        counter = _NgramCounter(ngrams)

        def extract_features(texts: pa.Array) -> pa.Array:
            rows, features, values = counter(texts)
            entries = to_struct_array(feature=features, value=values)
            return to_list_array(
                entries, np.searchsorted(rows, np.arange(len(texts) + 1))
            )

        return extract_features

    features_col = map_texts(
        "text", make_featurizer, "array<struct<feature: int, value: float>>"
    ).alias("features")
    table = examples.select("digest", "toxic", features_col).toArrow().sort_by("digest")
    feature_lists = table["features"].combine_chunks()
    target = np.array(table["toxic"], float)
    rows = feature_lists.value_parent_indices().to_numpy()
    features, values = map(np.asarray, feature_lists.flatten().flatten())
    prior_log_odds = np.log((num_toxic + 0.5) / (num_clean + 1))
    # Toxic texts are rare. Partly rebalance by weighting them by the square root of the imbalance.
    sample_weights = np.exp(-prior_log_odds * target / 2)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        margins = np.bincount(
            rows, values * (weights[:-1] * ratios)[features], len(target)
        )
        errors = sample_weights * (
            sigmoid(margins + prior_log_odds + weights[-1]) - target
        )
        loss_gradient = ratios * np.bincount(
            features, values * errors[rows], len(ngrams)
        )
        return np.append(loss_gradient + l2 * weights[:-1], errors.sum())

    weights = minimise(compute_gradient, len(ngrams) + 1, l1, steps=250)
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        ngrams[nonzero],
        weights[nonzero] * ratios[nonzero],
        prior_log_odds + weights[-1],
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", clean_text("text").alias("text"))
    by_digest = texts.join(broadcast(sample), "doc_id").groupBy(
        md5("text").alias("digest")
    )
    examples = by_digest.agg(
        any_value("text").alias("text"), F.max("toxic").alias("toxic")
    )
    return materialize(examples, "toxicity-examples")


def _select_ngram_features(
    examples: DataFrame, num_toxic: int, num_clean: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and log-count ratios of the top n-grams by G-test statistic."""
    get_char_hash_table = cache_per_worker(_build_char_hash_table)

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
            for row_offset, texts in iter_text_slices(batch["text"], 1 << 19):
                pairs = [
                    keys << _TEXT_BITS | rows
                    for keys, rows in _grams(texts, get_char_hash_table())
                ]
                keys, rows = np.divmod(distinct(np.concatenate(pairs)), 1 << _TEXT_BITS)
                starts = np.flatnonzero(run_start_mask(keys))
                toxic_freq = np.add.reduceat(is_toxic[row_offset + rows], starts)
                clean_freq = np.diff(starts, append=len(keys)) - toxic_freq
                yield pa.record_batch(
                    {"gram": keys[starts], "toxic": toxic_freq, "clean": clean_freq}
                )

    counts = examples.mapInArrow(
        count_doc_frequencies, "gram long, toxic long, clean long"
    ).groupBy("gram")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic_freq = col("toxic")
    clean_freq = col("clean")

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        terms = [
            when(n > 0, n * log(n / (positives + negatives))).otherwise(0)
            for n in (positives, negatives)
        ]
        return terms[0] + terms[1]

    split_ll = log_likelihood(toxic_freq, clean_freq) + log_likelihood(
        num_toxic - toxic_freq, num_clean - clean_freq
    )
    g_statistic = 2 * (split_ll - log_likelihood(lit(num_toxic), lit(num_clean)))
    ratio = log((toxic_freq + 1) / (num_toxic + 2)) - log(
        (clean_freq + 1) / (num_clean + 2)
    )
    top_ngrams = (
        counts.where(g_statistic >= MIN_EVIDENCE)
        .orderBy(g_statistic.desc(), "gram")
        .limit(limit)
    )
    keys, ratios = top_ngrams.select("gram", ratio).toArrow().sort_by("gram")
    return np.array(keys, np.int64), np.array(ratios, float)


class _NgramCounter:
    """Count the occurrences of a fixed set of n-grams in each text."""

    def __init__(self, ngrams: np.ndarray):
        self._symbols = _build_char_hash_table()
        self._grams = ngrams
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[ngrams >> _KEY_BITS - _FILTER_BITS] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse row indices, feature indices and log counts, sorted by row and feature."""
        pairs = []
        for keys, rows in _grams(texts, self._symbols):
            candidates = np.flatnonzero(
                self._filter.take(keys >> _KEY_BITS - _FILTER_BITS)
            )
            features = np.searchsorted(self._grams, keys[candidates])
            is_match = self._grams.take(features, mode="clip") == keys[candidates]
            pairs.append((rows[candidates] << 32 | features)[is_match])
        pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        return (
            pairs >> 32,
            pairs.astype(np.int32),
            np.log2(1 + counts, dtype=np.float32),
        )


def _build_char_hash_table() -> np.ndarray:
    """Map each character to a hash of its lowercase form, or to 0 if it is a word separator."""
    tables = CharacterTables()
    return mix64(tables.lower + GOLDEN_RATIO_64) * ~tables.is_kind(
        CharacterClass.SPACE, CharacterClass.PUNCTUATION
    )


def _grams(
    texts: pa.Array, char_hash_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys and row indices of all n-grams in the texts, one n-gram length at a time."""
    code_points, offsets = to_code_points(texts)
    char_hashes = np.insert(
        lookup_code_points(char_hash_table, code_points), offsets, 0
    )
    row_indices = offsets_to_row_indices(offsets + np.arange(len(offsets)))
    hashes = char_hashes[:-1] * GOLDEN_RATIO_64 + char_hashes[1:]
    within_word = np.ones(len(char_hashes) - 1, bool)
    is_word_end = (char_hashes != 0) & (np.roll(char_hashes, -1) == 0)
    for length in range(3, NGRAM_LENGTHS.stop):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + char_hashes[length - 1 :]
        within_word = within_word[:-1] & (char_hashes[length - 2 : -1] != 0)
        if length in NGRAM_LENGTHS:
            starts = np.flatnonzero(within_word & ~is_word_end[length - 1 :])
            yield (hashes[starts] >> 64 - _KEY_BITS).view(np.int64), row_indices[starts]
