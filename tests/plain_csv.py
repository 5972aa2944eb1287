"""Character-by-character reference parser for the feeds' CSV dialect, used to test the Spark reader."""

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal

from starloom.schemas import FEED_FILE_NAMES, FEEDS

FEED_BY_FILE_NAME = {
    name: feed for feed, names in FEED_FILE_NAMES.items() for name in names
}
_INTEGER_LIMITS = {"smallint": 2**15, "int": 2**31, "bigint": 2**63}


def decode(content: bytes) -> tuple[str, str]:
    encoding = "utf-8-sig" if content.startswith(b"\xef\xbb\xbf") else "utf-8"
    try:
        return encoding, content.decode(encoding)
    except UnicodeDecodeError:
        return "latin-1", content.decode("latin-1")


def _split(text: str) -> list[list[str | None] | None]:
    records, fields, pos, malformed = [], [], 0, False
    while pos < len(text) or fields:
        value, quoted = "", text[pos : pos + 1] == '"'
        if quoted:
            pos += 1
            while pos < len(text) and (text[pos] != '"' or text.startswith('""', pos)):
                value += text[pos]
                pos += 2 if text[pos] == '"' else 1
            malformed |= pos >= len(text)
            pos += 1
        while pos < len(text) and not text.startswith((",", "\n", "\r\n"), pos):
            malformed |= quoted or text[pos] == '"'
            value += text[pos]
            pos += 1
        fields.append(value if value or quoted else None)
        if not text.startswith(",", pos):
            records.append(None if malformed else fields)
            fields, malformed = [], False
        pos += 2 if text.startswith("\r\n", pos) else 1
    return records


def _convert(text: str | None, data_type: str):
    if text is None or data_type == "string":
        return text
    numeric_match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    if data_type == "date" and re.fullmatch("....-..-..", text):
        return datetime.date.fromisoformat(text)
    if data_type == "double" and (
        numeric_match or text in ("NaN", "Infinity", "+Infinity", "-Infinity")
    ):
        return float(text)
    if (
        data_type in _INTEGER_LIMITS
        and numeric_match
        and -_INTEGER_LIMITS[data_type] <= int(text) < _INTEGER_LIMITS[data_type]
    ):
        return int(text)
    if (
        data_type == "decimal(10,2)"
        and numeric_match
        and Decimal(text).copy_abs() < Decimal("99999999.995")
    ):
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    raise ValueError(text)


def parse(content: bytes, feed: str) -> list[tuple | None]:
    """Parse a file's data rows into typed tuples, with ``None`` for each malformed record."""
    records = []
    data_types = FEEDS[feed].types.values()
    for fields in _split(decode(content)[1])[1:]:
        try:
            records.append(
                tuple(
                    _convert(*pair)
                    for pair in zip(fields or [], data_types, strict=True)
                )
            )
        except ValueError:
            records.append(None)
    return records
