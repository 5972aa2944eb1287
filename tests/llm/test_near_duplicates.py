import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import near_duplicates, queries
from starloom.llm.minhash import CirculantMinHash, SimilarityConfig, build_shingle_sets
from starloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import read_input, rows_of, sample_folder


def shingles(text: str | None, size: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(
    texts: dict[int, str], shingle_size: int, threshold_percent: int
) -> dict:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in itertools.combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if c == high else c for doc_id, c in component_ids.items()
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), c, c == doc_id)
        for doc_id, c in component_ids.items()
    }


def test_signature_holds_minimum_for_each_circular_shift():
    hasher = CirculantMinHash(SimilarityConfig())
    (shingle_hashes,) = build_shingle_sets(pa.array([make_random_text(1, 5000)]), 5)
    indices = hasher.scatter[shingle_hashes >> 43]
    expected = [
        np.roll(hasher.permutation, -shift)[indices].min() for shift in range(175)
    ]
    assert hasher.signature(shingle_hashes).tolist() == expected


def test_signatures_approximate_jaccard_similarity():
    hasher = CirculantMinHash(SimilarityConfig())
    errors = []
    for seed in range(40):
        pair = [
            make_random_text(seed, 300),
            replace_random_words(make_random_text(seed, 300), seed, seed),
        ]
        a, b = (shingles(text, 5) for text in pair)
        signature_a, signature_b = map(
            hasher.signature, build_shingle_sets(pa.array(pair), 5)
        )
        errors.append((signature_a == signature_b).mean() - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.15


def test_sample_corpus_matches_brute_force(spark):
    folder = sample_folder("sf0.01")
    texts = {row["doc_id"]: row["text"] for row in read_input(folder, "documents")}
    assert by_id(queries.near_duplicates(spark, folder)) == brute_force_clusters(
        texts, 3, 85
    )


def test_large_clusters_transitive_chains_and_edge_cases_match_brute_force(
    spark, no_broadcast
):
    base_text = make_random_text(1, 120)
    boilerplate = make_random_text(2, 80)
    long_text = make_random_text(3, 60_000)
    texts = [replace_random_words(base_text, seed, seed % 9) for seed in range(150)]
    texts += [
        replace_random_words(replace_random_words(base_text, group_seed, 6), 200 + n, 1)
        for group_seed in (7, 8)
        for n in range(4)
    ]
    texts += [
        f"{boilerplate} {make_random_text(seed, seed % 40)}" for seed in range(60)
    ]
    texts += [
        " ".join(make_random_text(4, 400).split()[start : start + 100])
        for start in range(0, 200, 6)
    ]
    # A Jaccard similarity of 17/20 is exactly at the threshold; 16/19 is just below it.
    texts += [
        make_random_text(5, 22),
        make_random_text(5, 19),
        make_random_text(6, 21),
        make_random_text(6, 18),
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 900),
        "A\tb",
        "a  B\n",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    doc_ids = random.Random(0).sample(range(-1000, 1000), len(texts))
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, zip(doc_ids, texts)), SimilarityConfig(3, 0.85), 8
    )
    assert by_id(clusters_df) == brute_force_clusters(dict(zip(doc_ids, texts)), 3, 85)


def test_large_cluster_verification_is_roughly_linear(spark, monkeypatch):
    base_text = make_random_text(1, 150)
    candidate_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    docs = make_documents_df(
        spark, [replace_random_words(base_text, seed, seed % 8) for seed in range(6000)]
    )
    assert cluster_near_duplicates(docs).where("component_id = 0").count() > 3000
    assert sum(candidate_counts) < 3 * 6000


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    a = make_random_text(1, 50)
    b = make_random_text(2, 50)
    rows = [
        (3, a),
        (3, a),
        (9, a),
        (5, "z"),
        (5, b),
        (6, b),
        (None, a),
        (7, None),
        (8, ""),
    ]
    conflicting_columns = "kept", "component_id", "row", "count", "_salt"
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), *conflicting_columns
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema.simpleString() == docs.schema.simpleString()
    expected = [(3, a), (5, b), (7, None), (8, ""), (None, a)]
    assert sorted(rows_of(deduplicated_df), key=str) == [
        (*row, *["mine"] * 5) for row in expected
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_rejects_threshold_outside_unit_interval():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=80)
