import math
import re
from collections import Counter

import pytest

from starloom.llm import queries
from starloom.llm.language_model import compute_backoff_scores
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_input, rows_of, sample_folder, settings


def words_of(text: str | None) -> tuple:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def count_ngrams(texts: list, order: int) -> Counter:
    counts = Counter()
    for words in map(words_of, texts):
        for stop in range(1, len(words) + 1):
            counts.update(words[stop - n : stop] for n in range(min(order, stop) + 1))
    return counts


def brute_force_scores(
    rows: list[tuple], order: int, training_texts: list | None = None
) -> list[tuple]:
    counts = count_ngrams(training_texts or [text for _, text in rows], order)
    results = []
    for doc_id, text in rows:
        held_out_counts = count_ngrams([] if training_texts else [text], order)
        words = words_of(text)
        log10_score = 0.0
        words_by_order = [0] * (order + 1)
        for stop in range(1, len(words) + 1):
            ngram = words[max(0, stop - order) : stop]
            while len(ngram) > 1 and counts[ngram] == held_out_counts[ngram]:
                ngram = ngram[1:]
                log10_score = log10_score + math.log10(0.4)
            count = counts[ngram] - held_out_counts[ngram]
            context_count = counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
            log10_score += math.log10(
                max(count, 1) / (context_count + (len(ngram) == 1))
            )
            words_by_order[len(ngram) if count else 0] += 1
        perplexity = 10 ** (-log10_score / len(words)) if words else None
        results.append((doc_id, len(words), log10_score, words_by_order, perplexity))
    return results


def test_backoff_score_matches_hand_computed_value(spark):
    training_df = make_documents_df(spark, ["the cat sat", "The cat ran", "a dog sat"])
    (actual,) = compute_backoff_scores(
        make_documents_df(spark, ["the cat sat, dog sat down"]), training_df
    ).collect()
    factors = [2 / 10, 2 / 2, 1 / 2, 0.16 * 1 / 10, 0.4 * 1 / 1, 0.16 * 1 / 10]
    assert actual.log10_score == pytest.approx(math.log10(math.prod(factors)))
    assert actual.words_by_order == [1, 2, 2, 1]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_edge_case_rows_across_chunks_match_brute_force(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            replace_random_words(make_random_text(n % 5, 80), n, n % 20)
            for n in range(60)
        ),
        "la " * 500,
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        *[(3, texts[20])] * 2,
        (-1, make_random_text(1, 50_000)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "chunk", "partition", "counted", "perplexity"
    )
    scores_df = compute_backoff_scores(docs, order=order, chunk_bytes=20_000)
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 2000}):
        assert_same_rows(rows_of(scores_df), brute_force_scores(rows, order))


def test_text_similar_to_training_corpus_has_lower_perplexity(spark):
    training_texts = [make_random_text(n, 200) for n in range(20)]
    rows = [
        (0, replace_random_words(training_texts[0], 1, 10)),
        (1, " ".join(sorted(training_texts[0].split()))),
        (2, None),
    ]
    scores_df = compute_backoff_scores(
        make_documents_df(spark, rows),
        make_documents_df(spark, training_texts),
        chunk_bytes=2000,
    )
    assert_same_rows(rows_of(scores_df), brute_force_scores(rows, 3, training_texts))
    perplexity = by_id(scores_df.select("doc_id", "perplexity"))
    assert 20 * perplexity[0] < perplexity[1]


def test_sample_corpus_matches_brute_force(spark):
    folder = sample_folder("sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_input(folder, "documents")]
    assert_same_rows(
        rows_of(queries.compute_trigram_scores(spark, folder)),
        brute_force_scores(rows, 3),
    )


def test_handles_empty_input_and_null_text(spark):
    assert compute_backoff_scores(make_documents_df(spark, [])).collect() == []
    assert rows_of(compute_backoff_scores(make_documents_df(spark, [None]))) == [
        (0, 0, 0.0, [0] * 4, None)
    ]
