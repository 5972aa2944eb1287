import itertools
import random
from os.path import commonprefix

from pyspark.sql.functions import col

from starloom.llm import fingerprints
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)

PAIRS_SCHEMA = "id long, a string, b string"


def test_fingerprint_encodes_length_and_polynomial_hash_per_modulus(spark):
    def expected_fingerprint(text: str) -> str:
        parts = [len(text)]
        for base, modulus in zip(fingerprints.BASES, fingerprints.MODULI):
            terms = (
                (ord(char) + 1) * pow(base, n, modulus) for n, char in enumerate(text)
            )
            parts.append(sum(terms) % modulus)
        return "".join(f"{part:08x}" for part in parts)

    texts = [
        *EDGE_CASE_TEXTS,
        "\x00",
        "\x00\x00",
        make_random_text(1, 60_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts), "fingerprint")
    actual = by_id(docs.select("doc_id", fingerprints.fingerprint("text")))
    assert actual == {
        n: expected_fingerprint(text or "") for n, text in enumerate(texts)
    }


def test_common_prefix_suffix_and_similarity_match_brute_force(spark):
    long_text = make_random_text(1, 100_000)
    pairs = [
        *itertools.product(
            [*EDGE_CASE_TEXTS[:8], "aaaa", "aa", "abab", "aXba"], repeat=2
        )
    ]
    pairs += [
        (long_text, long_text),
        (long_text, f"{long_text[:300_000]}é{long_text[300_005:]}"),
    ]
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], PAIRS_SCHEMA
    )
    for n, actual in by_id(
        df.select("id", fingerprints.compare_texts("a", "b"))
    ).items():
        a, b = (text or "" for text in pairs[n])
        prefix = len(commonprefix([a, b]))
        suffix = len(commonprefix([a[prefix:][::-1], b[prefix:][::-1]]))
        assert (actual.common_prefix, actual.common_suffix) == (prefix, suffix)
        assert actual.likeness == (
            1 if a == b else (prefix + suffix) / max(len(a), len(b))
        )
        assert (actual.left_fingerprint == actual.right_fingerprint) == (a == b)


def test_longest_common_extension_and_span_equality_match_brute_force(spark):
    rng = random.Random(1)

    def random_int() -> int | None:
        return rng.choice([None, -1, 2**62, *range(10)])

    def random_text() -> str:
        return "".join(rng.choices("a🙂", [4, 1], k=rng.randrange(14)))

    rows = [
        (n, random_text(), random_text(), random_int(), random_int(), random_int())
        for n in range(2000)
    ]
    df = spark.createDataFrame(rows, f"{PAIRS_SCHEMA}, i long, j long, n long")
    span_args = "a", col("i"), "b", col("j")
    result_columns = fingerprints.longest_common_extension(
        *span_args
    ), fingerprints.spans_equal(*span_args, col("n"))
    actual = by_id(df.select("id", *result_columns))
    for row_id, a, b, i, j, n in rows:
        suffixes = [
            "" if start in (None, -1) else text[start:]
            for text, start in ((a, i), (b, j))
        ]
        extension = len(commonprefix(suffixes))
        assert actual[row_id] == (extension, n is not None and 0 <= n <= extension)


def test_compare_texts_returns_no_rows_for_empty_input(spark):
    assert (
        make_documents_df(spark, [])
        .select(fingerprints.compare_texts("text", "text"))
        .collect()
        == []
    )
