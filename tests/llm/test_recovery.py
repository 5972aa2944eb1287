"""Test that order-dependent operators return the same results after shuffle output is lost."""

from itertools import accumulate

from starloom.llm import queries
from starloom.llm.corpus import read_table
from starloom.llm.language_model import compute_backoff_scores
from tests.llm.test_language_model import brute_force_scores
from tests.support import assert_same_rows, rows_of, sample_folder
from tests.test_recovery import losing_shuffle_output


def test_ngram_counts_map_to_correct_chunks_after_shuffle_loss(spark):
    docs = read_table(spark, sample_folder("sf0.001"), "documents").select(
        "doc_id", "text"
    )
    with losing_shuffle_output(spark):
        actual = rows_of(compute_backoff_scores(docs, chunk_bytes=20_000))
    assert_same_rows(actual, brute_force_scores(rows_of(docs), 3))


def test_token_offsets_are_contiguous_after_shuffle_loss(spark):
    folder = sample_folder("sf0.001")
    with losing_shuffle_output(spark):
        doc_ids, offsets, token_counts, _ = zip(
            *sorted(rows_of(queries.build_token_file_index(spark, folder)))
        )
    assert (
        len(set(doc_ids))
        == len(doc_ids)
        == read_table(spark, folder, "documents").count()
    )
    assert offsets == (0, *accumulate(token_counts[:-1]))
