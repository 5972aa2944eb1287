"""Tests for benchmark decontamination. The benchmark questions are synthetic."""

import re

import pytest

from starloom.llm import queries
from starloom.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import read_input, rows_of, sample_folder

QUESTION_TEMPLATE = (
    "{0} buys {2} {4} of flour and {0} gives {3} {4} of it to {1}. "
    "How much flour does {5} have left for the bread?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", 12, 5, "kg", "he")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "Où dort le héron à l'aube?"),
    (3, "Too short"),
    (4, None),
    (5, "1 2 3 4 5 6 7 8 9 10 11 12"),
    (None, make_random_text(9, 30)),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("filter_bits", [26, 6])
def test_detects_rewritten_questions_without_false_positives(
    spark, no_broadcast, filter_bits
):
    rewritten = QUESTION_TEMPLATE.format(
        "Émile", "Priya", "1,250.5", "seven", "pounds", "she"
    )
    prefix = make_random_text(1, 100_000)
    contaminated = {
        10: f"{prefix} {ORIGINAL_QUESTION} {make_random_text(2, 20)}",
        11: ORIGINAL_QUESTION.upper().replace(" ", " |\n"),
        12: rewritten,
        13: "OÙ DORT LE HÉRON À L’AUBE",
    }
    clean = [
        QUESTION_TEMPLATE.format("Bo", "Bo", 3, 3, "kg", "she"),
        rewritten.replace("and Émile", "and Oscar"),
        "Où dort le héron? Too short.",
        "21 22 23 24 25 26 27 28 29 30 31 32",
        make_random_text(9, 30),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *contaminated.items(),
        *enumerate(clean, 20),
        (12, rewritten),
        (None, ORIGINAL_QUESTION),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "item_id", "key", "start", "id"
    )
    assert by_id(
        find_leaks(docs, make_benchmark_df(spark), filter_bits=filter_bits)
    ) == {
        10: (1, True, len(prefix) + 1, len(prefix) + len(ORIGINAL_QUESTION)),
        11: (1, True, 0, len(contaminated[11]) - 1),
        12: (1, False, 0, len(rewritten) - 1),
        13: (2, True, 0, len(contaminated[13])),
    }


def test_name_substitutions_must_be_consistent_across_windows(spark, no_broadcast):
    format_question = (
        "{0} picks {3} ripe plums in the old orchard behind the mill and carries them home, "
        "where {1} waits by the stove with an empty pot and a long wooden spoon. "
        "If {2} then eats {4} of them on the sly, how many go into the jam?"
    ).format
    contaminated = {
        1: format_question("Li", "Max", "Li", 9, 9),
        2: format_question("Ann", "Tom", "Ann", 30, 4),
        3: f"{format_question('Li', 'Max', 'Li', 8, 2)} {format_question('Ida', 'Li', 'Ida', 7, 1)}",
        4: format_question("Li", "Max", "Li", 8, 2).replace(
            "spoon.", f"spoon. {make_random_text(1, 30)}."
        ),
        5: format_question("Tom", "Ann", "Oscar", 6, 6),
    }
    clean = {
        6: format_question("Li", "Max", "Oscar", 9, 9),
        7: format_question("Li", "Li", "Li", 9, 9),
        8: format_question("Li", "Max", "Max", 9, 9),
    }
    docs = with_conflicting_columns(
        make_documents_df(spark, [*contaminated.items(), *clean.items()]),
        "names",
        "window",
    )
    items = make_benchmark_df(spark, [(1, format_question("Tom", "Ann", "Tom", 6, 6))])
    # Every window of this length contains a template slot, and none contains two names.
    leaks = find_leaks(docs, items, window=15)
    assert by_id(leaks.select("doc_id", "verbatim")) == {
        n: n == 5 for n in contaminated
    }


def test_flagging_and_dropping_preserve_other_rows_and_columns(spark):
    rewritten = QUESTION_TEMPLATE.format("Li", "Max", 9, 2, "grams", "she")
    rows = [
        (1, ORIGINAL_QUESTION),
        (2, rewritten),
        (3, None),
        (3, None),
        (None, "fine"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "contaminated", "row"
    )
    assert sorted(
        rows_of(flag_contaminated(docs, make_benchmark_df(spark))), key=str
    ) == [
        (1, True, [1], []),
        (2, True, [1], [1]),
        *[(3, False, [], [])] * 2,
        (None, False, [], []),
    ]
    clean_rows = sorted(
        rows_of(drop_contaminated(docs, make_benchmark_df(spark))), key=str
    )
    assert clean_rows == [(*row, "mine", "mine") for row in rows[2:]]


def test_empty_inputs_yield_no_contamination(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [ORIGINAL_QUESTION]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_sample_corpus_matches_naive_10_gram_search(spark):
    def extract_ngrams(text: str) -> set:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[n : n + 10]) for n in range(len(words) - 9)}

    folder = sample_folder("sf0.01")
    items = {
        row["item_id"]: extract_ngrams(row["text"])
        for row in read_input(folder, "benchmark")
    }
    docs = {
        row["doc_id"]: extract_ngrams(row["text"])
        for row in read_input(folder, "documents")
    }
    expected = {
        doc: [item for item in items if items[item] & ngrams]
        for doc, ngrams in docs.items()
    }
    assert any(expected.values())
    assert (
        by_id(queries.find_benchmark_leaks(spark, folder).select("doc_id", "item_ids"))
        == expected
    )
