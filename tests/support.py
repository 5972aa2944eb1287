"""Helpers that build small input tables and compare results."""

import contextlib
import datetime
import functools
import io
import json
import math
import os
import re
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from starloom import schemas
from starloom.crosscheck import with_star_ctes
from starloom.sources.archives import FEED_BUNDLES
from starloom.sources.landed_files import FEED_FILES

INPUT_TABLES = {
    table.name: table
    for table in (
        *schemas.FEEDS.values(),
        schemas.LATE_TRANSACTIONS,
        schemas.CUSTOMER_UPDATES,
        schemas.ARTICLE_UPDATES,
        schemas.transactions_table_for_year(2020),
        FEED_FILES,
        FEED_BUNDLES,
    )
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEXT_PARSERS = {
    "decimal(10,2)": Decimal,
    "date": datetime.date.fromisoformat,
    "timestamp_ntz": datetime.datetime.fromisoformat,
}

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

day = datetime.date.fromisoformat


def sample_folder(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def _make_arrow_table(table: schemas.Table, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading column values.

    Dates, timestamps and decimals may be given as strings.
    """
    records = [
        row if isinstance(row, dict) else dict(zip(table.types, row, strict=False))
        for row in rows
    ]
    columns = {
        name: pa.array(
            [_coerce_value(record.get(name), data_type) for record in records],
            _ARROW_TYPES[data_type],
        )
        for name, data_type in table.types.items()
    }
    return pa.table(columns)


def make_df(spark, table: schemas.Table, rows: list):
    return spark.createDataFrame(_make_arrow_table(table, rows), table.ddl)


def write_table(path: Path, table: schemas.Table, rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table, rows), path)


def write_inputs(folder: Path, **rows_by_table) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    assert rows_by_table.keys() <= INPUT_TABLES.keys()
    for name, table in INPUT_TABLES.items():
        write_table(folder / f"{name}.parquet", table, rows_by_table.get(name, []))
    return str(folder)


def _coerce_value(value, data_type: str):
    return (
        _TEXT_PARSERS[data_type](str(value))
        if value is not None and data_type in _TEXT_PARSERS
        else value
    )


def read_input(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def rows_of(frame) -> list[tuple]:
    return [tuple(row) for row in frame.collect()]


def get_query_plan(frame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        frame.explain("formatted")
    return buffer.getvalue()


def get_shuffle_schemas(frame) -> list[dict[str, object]]:
    """Return the column names and types of each shuffle in a DataFrame's physical plan."""

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            yield {
                f["name"]: f["type"] for f in json.loads(node.schema().json())["fields"]
            }
        children = node.children()
        for index in range(children.size()):
            yield from walk(children.apply(index))

    return list(walk(frame._jdf.queryExecution().executedPlan()))


def count_shuffled_rows(frame, column: str) -> int:
    """Count rows written by shuffles that include ``column``. Collect the DataFrame first."""

    def walk(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return walk(node.plan())
        row_count, children = 0, node.children()
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
        return row_count + sum(walk(children.apply(n)) for n in range(children.size()))

    return walk(frame._jdf.queryExecution().executedPlan())


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Query the tables in ``folder`` with in-process DuckDB and return column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def query_star(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    return run_sql(folder, with_star_ctes(statement))


@functools.cache
def sales_frame(folder: str) -> pd.DataFrame:
    """Load the sales in ``folder`` into pandas via DuckDB, for brute-force checks."""
    keys = "date, customer_id, article_id, sales_channel_id"
    statement = (
        f"SELECT {keys}, month, region_name, product_group_name, cents FROM sales"
    )
    columns, rows = query_star(folder, statement)
    return pd.DataFrame(rows, columns=columns).astype({"date": "datetime64[ns]"})


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that rows are equal, allowing a small tolerance for floating-point values."""
    assert len(actual) == len(expected)
    if not ordered:
        cells = (cell for row in actual + expected for cell in enumerate(row))
        float_indices = {n for n, value in cells if isinstance(value, float)}

        def sort_key(row: tuple) -> tuple:
            exact_values = [
                (v is None, v) for n, v in enumerate(row) if n not in float_indices
            ]
            return exact_values, [repr(row[n]) for n in float_indices]

        actual, expected = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = actual_row == expected_row or all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def assert_matches_sql(frame, folder: str, statement: str) -> None:
    """Assert that columns and rows match the SQL result, including row order if the query sets one."""
    columns, expected = run_sql(folder, statement)
    assert frame.columns == columns
    ordered = re.search(r"^ORDER BY", statement, re.MULTILINE) is not None
    assert_same_rows(rows_of(frame), expected, ordered)


@contextlib.contextmanager
def settings(spark, values: dict[str, object]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
