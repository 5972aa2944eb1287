"""Chat formatting by prefix-target expansion, in built-in functions only.

Every assistant turn becomes an example of its own: all earlier turns are its context, and only the
reply is under the loss mask.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

TRAINED_ROLE = "assistant"
# A conversation with more replies than this has its examples written by several tasks.
REPLIES_PER_TASK = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Writes ``<s>``, then for each turn ``<|role|>``, a line break, the text and ``</s>``.

    Inside roles and texts, the first character of a marker or of a ``reserved`` string is written
    as a numeric reference, ``&#60;`` for ``<``. So is the ``&`` of ``&#``, which makes that
    reversible.
    """

    begin: str = "<s>"
    role_open: str = "<|"
    role_close: str = "|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        if any(
            len(control) < 2 or re.search(r"[&#;\d]", control)
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters or more, and none of &#;0-9"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.begin, self.role_open, self.role_close, self.end, *self.reserved

    def _escapes(self) -> list[tuple[str, str, str]]:
        """Each escaped character, the pattern of where it is escaped, and its reference."""
        rests: dict[str, list[str]] = {}
        for control in ("&#", *self.controls):
            rests.setdefault(control[0], []).append(re.escape(control[1:]))
        return [
            (char, f"{re.escape(char)}(?={'|'.join(following)})", f"&#{ord(char)};")
            for char, following in rests.items()
        ]

    def escape(self, text: Column) -> Column:
        for _, pattern, reference in self._escapes():
            text = regexp_replace(text, pattern, reference)
        return text

    def unescape(self, text: Column) -> Column:
        for char, _, reference in reversed(self._escapes()):
            text = replace(text, lit(reference), lit(char))
        return text

    def header(self, role: Column) -> Column:
        return concat(
            lit(self.role_open), self.escape(role), lit(f"{self.role_close}\n")
        )

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted example, each a ``role`` and a ``text`` as they were given."""

        def turn(written: Column) -> Column:
            unopened = substr(written, lit(len(self.role_open) + 1))
            halves = split(unopened, re.escape(f"{self.role_close}\n"), 2)
            role, text = halves[0], halves[1]
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        parts = split(substr(formatted, lit(len(self.begin) + 1)), re.escape(self.end))
        return transform(F.slice(parts, 1, size(parts) - 1), turn)


def expand_prefixes(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    replies_per_task: int = REPLIES_PER_TASK,
) -> DataFrame:
    """Make training examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example has its ``conv_id``, the ``n_turns`` it shows, the ``formatted`` text, and the loss
    mask as ``loss_start`` (in code points, from 0) and ``loss_length``. The mask covers the reply
    without its end marker. ``is_last`` marks the example that shows the whole conversation. If that
    does not end with a reply it has an empty mask and is not ``trainable``, so no turn is lost.

    A null role or text is empty. Null turns come last, and equal turns are ordered by role and
    text; repeated rows stay. Rows with a null conv_id are one conversation. Other columns are
    ignored, and an empty table has no examples. A conversation must fit one value, as its last
    example does.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    order = struct(isnull("turn"), "turn", role, text)
    gathered = turns.groupBy("conv_id").agg(
        sort_array(collect_list(order)).alias("turns")
    )

    def written(turn: Column) -> Column:
        header = template.header(turn["role"])
        return struct(
            concat(header, template.escape(turn["text"]), lit(template.end)).alias(
                "text"
            ),
            length(header).alias("header_length"),
            (turn["role"] == TRAINED_ROLE).alias("trainable"),
        )

    count = size("turns")
    ends = F.filter(
        sequence(lit(1), count),
        lambda n: (n == count) | (element_at("turns", n)["role"] == TRAINED_ROLE),
    )
    rendered = gathered.withColumn("ends", ends).withColumn(
        "turns", transform("turns", written)
    )

    replies = turns.where(col("role") == TRAINED_ROLE).groupBy("conv_id").count()
    if not replies.where(col("count") > replies_per_task).isEmpty():
        rendered = _distribute_replies(rendered, replies_per_task)
    examples = rendered.select("conv_id", "turns", explode("ends").alias("n_turns"))

    shown = array_join(F.slice("turns.text", 1, col("n_turns")), "")
    examples = examples.select(
        "conv_id",
        "n_turns",
        concat(lit(template.begin), shown).alias("formatted"),
        element_at("turns", col("n_turns")).alias("last"),
        (col("n_turns") == count).alias("is_last"),
    )
    reply_length = length("last.text") - col("last.header_length") - len(template.end)
    loss_length = when(col("last.trainable"), reply_length).otherwise(0)
    return examples.select(
        "conv_id",
        "n_turns",
        "formatted",
        (length("formatted") - len(template.end) - loss_length).alias("loss_start"),
        loss_length.alias("loss_length"),
        "last.trainable",
        "is_last",
    )


def _distribute_replies(conversations: DataFrame, per_task: int) -> DataFrame:
    """Share each conversation's ``ends`` among tasks, as its examples grow with its square."""
    first = explode(sequence(lit(1), size("ends"), lit(per_task)))
    shares = conversations.withColumn("first", first).hint(
        "rebalance", "conv_id", "first"
    )
    return shares.withColumn("ends", F.slice("ends", col("first"), per_task))


def reconstruct_conversations(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Recover each conversation from its examples alone, to audit them.

    Returns ``conv_id``, its ``turns``, the ``trained_text`` under all its masks, unescaped and in
    order, and the ``formatted_chars`` of all its examples.
    """
    masked = substr("formatted", col("loss_start") + 1, "loss_length")
    replies = collect_list(struct("n_turns", template.unescape(masked).alias("text")))
    merged = examples.groupBy("conv_id").agg(
        F.max(when(col("is_last"), col("formatted"))).alias("whole"),
        array_join(sort_array(replies)["text"], "").alias("trained_text"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    turns = template.parse(col("whole")).alias("turns")
    return merged.select("conv_id", turns, "trained_text", "formatted_chars")
