"""Synthetic texts and DataFrame helpers for the tests."""

import random

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

# Synthetic edge cases that tokenizers and splitters often mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's 12,50 €; we'll   see!?  'Tis Tom's.",
    "  leading and trailing  ",
    "ΟΔΟΣ İstanbul ǅ ß ẞ Å Å é ́ ạ̈",
    "no break em line\x85next\x1cfile​zero﻿mark",
    "日本語のテキスト、中文。한국어 🙂👩‍👩‍👧 𠀀 \U0010ffff",
    "nul\x00inside \x01\x7f",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> x.<|endoftext|>. <s> </s> <unk> <0x41>",
    "▁under ▁▁score▁ ▁",
    "def f(x):\n\n\treturn x**2  # ok...\r\n" + " " * 40 + "end",
    "abc" * 700,
    "=" * 1000 + "e" * 999,
]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate text from random syllables, so that word sequences rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique placeholder words."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark, texts):
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from texts with IDs assigned from 0."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(frame, *names: str):
    """Add constant columns whose names collide with the columns an operator creates."""
    return frame.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def by_id(frame) -> dict:
    rows = frame.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
