"""Bitmaps of days within one year, stored as six 64-bit columns with one bit per day.

A bitmap has a fixed size regardless of the input row count, and bitmaps merge with bitwise OR. This
allows distinct days to be counted in the same aggregation as sums, and across streaming batches.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    btrim,
    call_function,
    concat,
    datediff,
    length,
    lit,
    lpad,
    split,
    when,
)

from starloom.functions.calendar import year_start

_WORD_BITS = 64
DAY_BITMAP_COLUMNS = [f"days_{word_index}" for word_index in range(6)]


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` (0..63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def collect_day_bitmap(day: Column, year: int) -> list[Column]:
    """Return aggregate expressions that build a day bitmap. All dates must be within ``year``."""
    day_offset = datediff(day, lit(year_start(year)))
    mask = bit_mask(day_offset % _WORD_BITS)
    word_index = call_function("div", day_offset, lit(_WORD_BITS))
    return [
        bit_or(when(word_index == i, mask).otherwise(0)).alias(name)
        for i, name in enumerate(DAY_BITMAP_COLUMNS)
    ]


def merge_day_bitmaps() -> list[Column]:
    """Return aggregate expressions that compute the union of day bitmaps."""
    return [bit_or(name).alias(name) for name in DAY_BITMAP_COLUMNS]


def count_days() -> Column:
    return reduce(add, map(bit_count, DAY_BITMAP_COLUMNS))


def longest_gap() -> Column:
    """Return the maximum difference in days between successive dates, or null if fewer than two."""
    bits = concat(
        *(lpad(F.bin(name), _WORD_BITS, "0") for name in reversed(DAY_BITMAP_COLUMNS))
    )
    zero_runs = split(btrim(bits, lit("0")), "1")
    return when(count_days() > 1, length(array_max(zero_runs)) + 1)
