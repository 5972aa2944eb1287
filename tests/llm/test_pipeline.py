import pytest

import corpus_pipeline
from starloom.llm.corpus import read_table
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.texts import by_id, make_documents_df, with_conflicting_columns
from tests.support import read_input, sample_folder

FILTERS = dict(corpus_pipeline.PIPELINE_STAGES[:-1])


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    folder = sample_folder("sf0.01")
    tokens_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    stage_outputs = [spark.read.parquet(str(tmp_path / name)) for name in FILTERS]
    assert all(
        docs.dtypes == read_table(spark, folder, "documents").dtypes
        for docs in stage_outputs
    )
    high_quality, non_toxic, deduplicated, decontaminated = (
        by_id(docs.select("doc_id", "text")) for docs in stage_outputs
    )
    assert (
        high_quality.items()
        > non_toxic.items()
        > deduplicated.items()
        > decontaminated.items()
    )

    labels = read_input(folder, "labels")
    assert sum(
        (row["doc_id"] in high_quality) == row["quality"] for row in labels
    ) > 0.98 * len(labels)
    labels = [row for row in labels if row["doc_id"] in high_quality]
    assert sum(
        (row["doc_id"] in non_toxic) != row["toxic"] for row in labels
    ) > 0.95 * len(labels)
    assert deduplicated.keys() == {
        doc_id
        for doc_id, (*_, is_representative) in brute_force_clusters(
            non_toxic, 5, 80
        ).items()
        if is_representative
    }
    benchmark_texts = [row["text"] for row in read_input(folder, "benchmark")]
    assert decontaminated == {
        doc_id: text
        for doc_id, text in deduplicated.items()
        if not any(item in text for item in benchmark_texts)
    }
    assert by_id(tokens_df.select("doc_id", "n_tokens")).keys() == decontaminated.keys()


@pytest.mark.parametrize("name", FILTERS)
def test_filter_keeps_or_drops_edge_case_rows_without_modifying_them(spark, name):
    folder = sample_folder("sf0.001")
    turns = read_input(folder, "conversations")
    text = next(row["text"] for row in turns if len(row["text"]) > 600)
    rows = [(1, None), (2, ""), (3, text), (3, text), (None, text), (4, text * 500)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "kept", "toxic", "row", "a.b"
    )
    filtered_df = FILTERS[name](spark, docs, folder)
    assert filtered_df.dtypes == docs.dtypes
    output_rows = filtered_df.collect()
    assert set(output_rows) <= set(docs.collect())
    assert [row.doc_id for row in output_rows].count(3) == (
        1 if name == "near_duplicates" else 2
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        empty_df = read_table(spark, sample_folder("sf0.001"), table).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
