"""Tests for chat formatting. All conversations are synthetic."""

import random
import re

import pytest

from starloom.llm.chat import ChatTemplate, expand_prefixes, reconstruct_conversations
from tests.llm.texts import by_id, with_conflicting_columns
from tests.support import get_query_plan, rows_of

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_each_reply_yields_example_with_only_that_reply_trainable(spark):
    roles = ["user", "assistant", "user", "assistant", "user"]
    rows = [
        (1, n, *turn) for n, turn in enumerate(zip(roles, "A🙂 B C D</s> E".split()))
    ]
    first = "<s><|user|>\nA🙂</s><|assistant|>\nB</s>"
    second = f"{first}<|user|>\nC</s><|assistant|>\nD&#60;/s></s>"
    full_text = f"{second}<|user|>\nE</s>"
    examples = expand_prefixes(spark.createDataFrame(rows[::-1], TURNS_SCHEMA))
    assert rows_of(examples.orderBy("n_turns")) == [
        (1, 2, first, first.index("B"), 1, True, False),
        (1, 4, second, second.index("D"), 9, True, False),
        (1, 5, full_text, len(full_text) - 4, 0, False, True),
    ]
    assert not re.search(
        "Eval.*Python|InPandas|InArrow",
        get_query_plan(reconstruct_conversations(examples)),
    )


@pytest.mark.parametrize(
    ("template", "replies_per_task"),
    [(ChatTemplate(), 512), (ChatTemplate("[B]", "[R:", ":R]", "[E]", ()), 7)],
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template, replies_per_task):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *"<|>[]/:s&#;\n\\$é",
        "&#60;",
        "&#38;",
        "&#91;",
        "amp",
    ]

    def random_text() -> str | None:
        return rng.choice(
            [None, "".join(rng.choices(fragments, k=rng.randrange(8)))] + ["ok"]
        )

    def random_role() -> str | None:
        return rng.choice(["user", "assistant", "assistant", "system", random_text()])

    rows = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, *range(6)]),
            random_role(),
            random_text(),
        )
        for _ in range(900)
    ]
    rows += rows[:50] + [(-1, n, random_role(), random_text()) for n in range(200)]
    rows += [(-2, 0, "user", "no reply"), (-3, 0, "assistant", "long </s>" * 200_000)]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "turns", "formatted", "first", "ends"
    )
    examples = expand_prefixes(turns, template, replies_per_task)
    assert examples.where("trainable").count() == sum(
        row[2] == "assistant" for row in rows
    )

    actual = by_id(reconstruct_conversations(examples, template))
    assert actual.keys() == {row[0] for row in rows}
    for conv_id, (turns, trained_text, _) in actual.items():
        input_turns = [
            (n is None, n, r or "", text or "")
            for c, n, r, text in rows
            if c == conv_id
        ]
        expected = [turn[2:] for turn in sorted(input_turns)]
        assert [tuple(turn) for turn in turns] == expected
        assert trained_text == "".join(text for r, text in expected if r == "assistant")
    for example in examples.where("conv_id >= 0").collect():
        assert example.formatted.count(template.end) == example.n_turns
        assert not any(control in example.formatted for control in template.reserved)


def test_empty_input_yields_no_examples(spark):
    assert (
        reconstruct_conversations(
            expand_prefixes(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_rejects_marker_that_escaping_could_produce():
    with pytest.raises(ValueError):
        ChatTemplate(end="###")
