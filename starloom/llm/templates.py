"""Canonical templates: texts with their numbers, names and units replaced by typed placeholders.

A token is a run of letters, a number, or a single ideograph or unit sign. Case, whitespace and
punctuation are ignored. A name is a capitalised word that is not one of the common words below.
"""

from collections.abc import Collection
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.characters import (
    CharacterTables,
    CharacterClass,
    to_code_points,
    lookup_code_points,
)
from starloom.llm.hashing import GOLDEN_RATIO_64, SpanHashes, mix64, find_runs
from starloom.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice
""".split()
# Units of length, mass, volume, time, money, etc. The default lexicon adds their -s plurals.
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch
    inches foot feet ft yard yd mile mph kph mg g kg milligram gram kilogram kilo ton tonne ounce oz
    pound lb ml l milliliter millilitre liter litre cup pint quart gallon sec second min minute h hr
    hour day week month year cent dollar euro yen rupee usd eur gbp percent degree celsius
    fahrenheit watt kw kwh volt joule calorie byte kb mb gb
""".split()
# English words that are capitalised because they begin a sentence, not because they are names.
COMMON_WORDS = """
    a after all an and are as at before but by calculate can did do does each every find for from
    given how i if in is it its let of on or so solve suppose that the their then there these they
    this those to was we were what when where which while who why will with you
""".split()
# Pronouns that vary with the name they refer to. All are normalised to the same token.
GENDERED_WORDS = "he she him her his hers himself herself".split()


class SlotType(IntEnum):
    NONE = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


@dataclass(frozen=True)
class Lexicon:
    """Language-specific word lists used to assign slot types."""

    numbers: Collection[str] = tuple(NUMBER_WORDS)
    units: Collection[str] = tuple(
        unit + suffix for unit in UNIT_WORDS for suffix in ("", "s")
    )
    common: Collection[str] = tuple(COMMON_WORDS)
    gendered: Collection[str] = tuple(GENDERED_WORDS)


@dataclass
class Tokens:
    """Tokens for a batch of texts. A window is defined by its start token index and length."""

    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    words: np.ndarray
    slots: np.ndarray
    canonical: np.ndarray

    def __post_init__(self):
        self.text = offsets_to_row_indices(self.offsets)
        self.tokens_left = self.offsets[1:][self.text] - np.arange(len(self.text))
        self.wording, self.template = SpanHashes(self.words), SpanHashes(self.canonical)
        self._slots_before = lengths_to_offsets(self.canonical != self.words)

    def is_template(self, window_starts: np.ndarray, length: int) -> np.ndarray:
        """Return whether each window has slots and enough literal words to be distinctive."""
        slot_counts = (
            self._slots_before[window_starts + length]
            - self._slots_before[window_starts]
        )
        return (slot_counts > 0) & (2 * slot_counts <= length)

    def slot_pattern(self, window_starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the pattern of repeated slot values in each window.

        Two windows of the same template share a pattern if and only if there is a one-to-one
        mapping between their slot values (Baker's parameterised match).
        """
        positions = window_starts[:, None] + np.arange(length)
        values = self.words[positions] * (self.slots[positions] != SlotType.NONE)
        first_occurrence = (values[:, :, None] == values[:, None, :]).argmax(axis=2)
        return first_occurrence.astype(np.uint64) @ mix64(
            np.arange(length, dtype=np.uint64) + GOLDEN_RATIO_64
        )

    def names(self, window_starts: np.ndarray, length: int) -> pa.Array:
        """Return the hashes of the values in each window's name slots, in order."""
        positions = window_starts[:, None] + np.arange(length)
        is_name = self.slots[positions] == SlotType.NAME
        hashes = self.words[positions[is_name]].view(np.int64)
        return to_list_array(hashes, lengths_to_offsets(is_name.sum(axis=1)))


class Canonicaliser:
    def __init__(self, lexicon: Lexicon):
        tables = CharacterTables()
        self._capital = tables.is_kind(CharacterClass.CAPITAL)
        self._kinds = np.where(
            self._capital, np.uint8(CharacterClass.LETTER), tables.kind
        )
        self._kinds[
            tables.is_kind(CharacterClass.PUNCTUATION, CharacterClass.SYMBOL)
        ] = CharacterClass.SPACE
        self._symbols = mix64(tables.lower + GOLDEN_RATIO_64)
        self._symbols[ord("ς")] = self._symbols[ord("σ")]
        self._placeholders = mix64(np.array(list(SlotType), np.uint64))

        slot_by_word = dict.fromkeys(
            [*lexicon.common, *lexicon.gendered], SlotType.NONE
        )
        slot_by_word |= dict.fromkeys(lexicon.units, SlotType.UNIT)
        slot_by_word |= dict.fromkeys(lexicon.numbers, SlotType.NUMBER)
        code_points, offsets = to_code_points(pa.array(list(slot_by_word), pa.string()))
        word_hashes = self._hash(code_points, offsets[:-1], np.diff(offsets))
        self._listed = pa.array(word_hashes)
        self._listed_slots = np.array(list(slot_by_word.values()), np.uint8)
        self._listed_as = np.where(
            [word in lexicon.gendered for word in slot_by_word],
            GOLDEN_RATIO_64,
            word_hashes,
        )

    def __call__(self, texts: pa.Array) -> Tokens:
        code_points, offsets = to_code_points(texts)
        kinds, starts, lengths = self._cut(code_points, offsets)
        word_hashes = self._hash(code_points, starts, lengths)
        slot_masks = {
            SlotType.NUMBER: kinds == CharacterClass.DIGIT,
            SlotType.NAME: lookup_code_points(self._capital, code_points[starts]),
            SlotType.UNIT: kinds == CharacterClass.UNIT_SIGN,
        }
        slots = np.select(list(slot_masks.values()), list(slot_masks))
        literal_hashes = word_hashes.copy()
        lexicon_indices = (
            pc.index_in(word_hashes, self._listed).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(lexicon_indices >= 0)
        slots[matched] = self._listed_slots[lexicon_indices[matched]]
        literal_hashes[matched] = self._listed_as[lexicon_indices[matched]]
        canonical = np.where(
            slots == SlotType.NONE, literal_hashes, self._placeholders[slots]
        )

        token_offsets = np.searchsorted(starts, offsets)
        starts = starts - np.repeat(offsets[:-1], np.diff(token_offsets))
        return Tokens(
            token_offsets, starts, starts + lengths, word_hashes, slots, canonical
        )

    def _hash(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return mix64(
            SpanHashes(lookup_code_points(self._symbols, code_points))(starts, lengths)
        )

    def _cut(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each token's kind, start and length. ``1,250.5`` is one token; ``5kg`` is two."""
        kinds = lookup_code_points(self._kinds, code_points)
        between_digits = (
            np.flatnonzero(
                (kinds[:-2] == CharacterClass.DIGIT)
                & (kinds[2:] == CharacterClass.DIGIT)
            )
            + 1
        )
        between_digits = between_digits[
            ~np.isin(between_digits, [offsets, offsets - 1])
        ]
        kinds[between_digits[np.isin(code_points[between_digits], list(b".,"))]] = (
            CharacterClass.DIGIT
        )
        is_standalone = (kinds == CharacterClass.IDEOGRAPH) | (
            kinds == CharacterClass.UNIT_SIGN
        )
        in_token = kinds != CharacterClass.SPACE
        is_boundary = (
            ((kinds[1:] != kinds[:-1]) | is_standalone[1:])
            & in_token[1:]
            & in_token[:-1]
        )
        starts, lengths = find_runs(
            in_token, np.concatenate([offsets, np.flatnonzero(is_boundary) + 1])
        )
        return kinds[starts], starts, lengths
