"""Column expressions for parsing the strict CSV dialect used by the feeds.

Records end with LF or CRLF, and fields are comma-delimited. A double-quoted field may contain
commas, line breaks and doubled quotes. An empty field is null if unquoted, or an empty string if
quoted.

Spark's built-in CSV reader cannot report record numbers for malformed records, and silently coerces
values such as ``"12,50"``. Use these expressions where that matters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    decode,
    is_valid_utf8,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_OPEN_QUOTED = r'"(?:[^"]++|"")*+'
_VALID_FIELD = rf'(?:{_OPEN_QUOTED}"|[^",]*+)'
_VALID_RECORD = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"
# Only a leading quote opens a quoted field, so a stray quote invalidates only its own record.
_ANY_FIELD = rf'(?:{_OPEN_QUOTED}"?+)?+[^,\n]*+'
_ANY_RECORD = rf"(?!\z){_ANY_FIELD}(?:,{_ANY_FIELD})*+(?:\n|\z)"
_ENDS_IN_QUOTES = rf"\A(?:{_ANY_FIELD},)*+{_OPEN_QUOTED}\z"

_INTEGER = r"[+-]?\d++"
_NUMERAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# Accepted input format for each data type.
_TYPE_PATTERNS = {
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal": _NUMERAL,
    "double": rf"{_NUMERAL}|NaN|[+-]?Infinity",
}


def detect_encoding(content: Column) -> Column:
    """Return ``latin-1`` for invalid UTF-8, ``utf-8-sig`` for UTF-8 with a BOM, else ``utf-8``."""
    text = content.cast("string")
    return (
        when(~is_valid_utf8(text), "latin-1")
        .when(text.startswith(BYTE_ORDER_MARK), "utf-8-sig")
        .otherwise("utf-8")
    )


def decode_content(content: Column) -> Column:
    """Decode file content using the same rules as ``detect_encoding``, stripping the BOM."""
    text = content.cast("string")
    return (
        when(~is_valid_utf8(text), decode(content, "ISO-8859-1"))
        .when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2)))
        .otherwise(text)
    )


def split_records(text: Column) -> Column:
    """Split CSV text into an array of records, preserving line endings."""
    return regexp_extract_all(text, lit(_ANY_RECORD), 0)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field, continuing its record on the next line."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    return when(line.contains('"'), text.rlike(_ENDS_IN_QUOTES)).otherwise(
        starts_in_quotes
    )


def strip_line_ending(record: Column) -> Column:
    eol_length = (
        when(record.endswith("\r\n"), 2).when(record.endswith("\n"), 1).otherwise(0)
    )
    return left(record, length(record) - eol_length)


def split_fields(record: Column) -> Column:
    """Split a record into an array of raw fields, or return null for a stray or unclosed quote."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_VALID_FIELD})")
    )
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_VALID_RECORD), quoted_fields
    )


def unquote_field(field: Column) -> Column:
    unquoted = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(unquoted, lit('""'), lit('"'))).when(
        field != "", field
    )


def cast_field(value: Column, data_type: str) -> Column:
    """Cast a string field to ``data_type``, returning null if it is malformed or out of range.

    Decimals are rounded to their scale, with ties rounded away from zero.
    """
    if data_type == "string":
        return value
    base_type = data_type.partition("(")[0]
    converted = value.try_cast(data_type)
    if base_type == "decimal":
        # Short-circuit tiny values to zero: rounding 1e-99999999 digit by digit would take hours.
        is_near_zero = value.rlike(r"[eE]") & (F.abs(value.try_cast("double")) < 1e-40)
        converted = when(is_near_zero, lit(0).cast(data_type)).otherwise(converted)
    return when(value.rlike(rf"\A(?:{_TYPE_PATTERNS[base_type]})\z"), converted)
