"""Pack string ids as binary to reduce shuffle size, as shuffle compression cannot shrink hex text.

Lowercase hex strings are packed at two digits per byte, and other strings keep their original
bytes. A prefix byte identifies the encoding, so two ids are equal if and only if their packed
values are equal. Sort order is not preserved.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, lower, startswith, substr, when

_DIGITS, _TEXT = b"\x00", b"\x01"


def get_string_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    dtypes = dict(df.dtypes)
    return [name for name in columns if dtypes[name] == "string"]


def pack_id_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: expr(pack_id_sql(name)) for name in columns})


def unpack_id_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: _unpack_id(F.col(name)) for name in columns})


def pack_id_sql(column_name: str) -> str:
    """Return the SQL expression that packs an id column."""
    col = f"`{column_name}`"
    is_hexadecimal = (
        rf"octet_length({col}) % 2 = 0 AND {col} RLIKE r'\A[0123456789abcdef]*\z'"
    )
    fallback_sql = f"concat(X'{_TEXT.hex()}', CAST({col} AS BINARY))"
    return f"if({is_hexadecimal}, concat(X'{_DIGITS.hex()}', unhex({col})), {fallback_sql})"


def _unpack_id(packed: Column) -> Column:
    payload = substr(packed, lit(2))
    is_hexadecimal = startswith(packed, lit(_DIGITS))
    return when(is_hexadecimal, lower(F.hex(payload))).otherwise(payload.cast("string"))
