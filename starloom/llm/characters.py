"""Convert text to code point arrays and classify characters using lookup tables."""

import unicodedata
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.ragged import get_byte_buffers, lengths_to_offsets

# The lookup tables end at the first supplementary ideograph; higher code points are clamped to it.
_MAX_TABLE_CODE_POINT = 0x20000
# Uncased letters at or above this code point belong to scripts without spaces between words.
_FIRST_IDEOGRAPH = 0x3040


class CharacterClass(IntEnum):
    SPACE = 0
    LETTER = 1
    CAPITAL = 2
    IDEOGRAPH = 3
    DIGIT = 4
    PUNCTUATION = 5
    UNIT_SIGN = 6
    SYMBOL = 7


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of code points and the offsets that delimit each text."""
    encoded = str(get_byte_buffers(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(encoded, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def _classify_char(char: str) -> CharacterClass:
    category = unicodedata.category(char)
    if char.isspace():
        return CharacterClass.SPACE
    if category in ("Lu", "Lt"):
        return CharacterClass.CAPITAL
    if category == "Lo" and ord(char) >= _FIRST_IDEOGRAPH:
        return CharacterClass.IDEOGRAPH
    if category[0] in "LM":
        return CharacterClass.LETTER
    if category[0] == "N":
        return CharacterClass.DIGIT
    if category == "Sc" or char in "%‰°":
        return CharacterClass.UNIT_SIGN
    if category in ("Pd", "Pi", "Pf") or char in ".,;:?'\"()¿。、，":
        return CharacterClass.PUNCTUATION
    return CharacterClass.SYMBOL


class CharacterTables:
    """Lookup tables for each code point's character class (``kind``) and lowercase (``lower``).

    Use ``lookup_code_points`` to index them.
    """

    def __init__(self):
        chars = list(map(chr, range(_MAX_TABLE_CODE_POINT + 1)))
        self.kind = np.array(list(map(_classify_char, chars)), np.uint8)
        self.lower = np.array([ord(char.lower()[0]) for char in chars], np.uint32)

    def is_kind(self, *char_classes: CharacterClass) -> np.ndarray:
        return np.isin(self.kind, char_classes)


def lookup_code_points(table: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return table.take(code_points, mode="clip")
