"""Clean raw values from the customer export and convert them to dimension attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    btrim,
    call_function,
    conv,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
    zeroifnull,
)

# Age range labels mapped to their inclusive upper bounds.
AGE_RANGES = {
    "0-17": 17,
    "18-24": 24,
    "25-34": 34,
    "35-44": 44,
    "45-54": 54,
    "55-64": 64,
    "65+": 120,
}
MAX_AGE = max(AGE_RANGES.values())
UNKNOWN_AGE = "UNKNOWN"

_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# Possessive quantifiers prevent the regex engine from recursing, regardless of input length.
_HEX_NUMERAL = r"(?i)\A[+-]?(?:0x_?)?([0-9a-f]++(?:_[0-9a-f]++)*+)\z"
# Twelve hex digits plus a 15-bit remainder fit in a signed 64-bit integer.
_LIMB_DIGITS = 12
_MAX_MODULUS = 2**15
# Nearly all postal codes are plain hex digests of this length, so they can skip the general parser.
_DIGEST_DIGITS = 64


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def normalize_token(text: Column) -> Column:
    """Trim Unicode whitespace and convert blank strings or ``nan`` (case-insensitive) to null."""
    token = btrim(text, lit(_WHITESPACE))
    return when(~token.rlike(r"(?i)\A(?:nan)?\z"), token)


def lenient_int(value: Column, kind: str = "int") -> Column:
    """Cast a number or numeric string such as ``1.0`` to an integer, truncating toward zero.

    Invalid input, NaN, infinities and values that overflow the integer type ``kind`` become null.
    """
    return value.try_cast("double").try_cast("bigint").try_cast(kind)


def clean_age(value: Column) -> Column:
    """Return the age in whole years, or null if it is invalid or outside 0..120."""
    age = lenient_int(value, "smallint")
    return when((age >= 0) & (age <= MAX_AGE), age)


def age_range(age: Column) -> Column:
    """Return the range label for an integer age, or ``UNKNOWN`` if it is null or out of range."""
    label = when(age < 0, UNKNOWN_AGE)
    for name, upper_bound in AGE_RANGES.items():
        label = label.when(age <= upper_bound, name)
    return label.otherwise(UNKNOWN_AGE)


def hex_bucket(text: Column, modulus: int = 10) -> Column:
    """Return the non-negative remainder of a hex string modulo ``modulus``, or null if invalid.

    A sign, a ``0x`` prefix, single underscores between digits and surrounding whitespace are
    allowed. The value is reduced one limb (chunk of digits) at a time, so input of any length can
    be processed without integer overflow.
    """
    if not 0 < modulus <= _MAX_MODULUS:
        raise ValueError(f"modulus must lie in 1..{_MAX_MODULUS}, not {modulus}")
    is_digest = text.rlike(rf"\A\p{{XDigit}}{{{_DIGEST_DIGITS}}}\z")
    remainder = when(is_digest, _digest_mod(text, modulus))
    return remainder.otherwise(_hex_numeral_mod(text, modulus)).cast("smallint")


def _hex_to_bigint(limb: Column) -> Column:
    return conv(limb, 16, 10).cast("bigint")


def _digest_mod(digest: Column, modulus: int) -> Column:
    remainder = lit(0).cast("bigint")
    for start in range(0, _DIGEST_DIGITS, _LIMB_DIGITS):
        width = min(_LIMB_DIGITS, _DIGEST_DIGITS - start)
        remainder = (
            remainder * 16**width + _hex_to_bigint(digest.substr(start + 1, width))
        ) % modulus
    return remainder


def _hex_numeral_mod(text: Column, modulus: int) -> Column:
    def accumulate_limb(remainder: Column, limb: Column) -> Column:
        shifted = call_function("shiftleft", zeroifnull(remainder), length(limb) * 4)
        return (shifted + _hex_to_bigint(limb)) % modulus

    digits = replace(regexp_extract(normalize_token(text), _HEX_NUMERAL, 1), lit("_"))
    limbs = regexp_extract_all(digits, lit(f".{{1,{_LIMB_DIGITS}}}"), 0)
    unsigned_remainder = aggregate(limbs, lit(None).cast("bigint"), accumulate_limb)
    return pmod(when(text.contains("-"), -1).otherwise(1) * unsigned_remainder, modulus)
