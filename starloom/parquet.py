"""Shared Parquet writer for persistent and scratch tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Spark splits scans by bytes, so without a row limit one task would read a highly compressed table.
ROWS_PER_FILE = 1_000_000

# Long ids overflow Parquet's default 1 MB dictionary page, and Snappy cannot compress their digits.
_TEXT_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.dictionary.page.size": 16 << 20,
}

# Keeping a file open per partition (month or verdict) lets a task write without sorting first.
_MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 16


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "error"
) -> None:
    """Write ``df`` to a Parquet directory.

    Partitioned writes set the session's concurrent writer limit to ``MAX_OPEN_FILES`` if unset.
    """
    conf = df.sparkSession.conf
    if partition_by and conf.get(_MAX_OPEN_FILES_CONF, None) is None:
        conf.set(_MAX_OPEN_FILES_CONF, MAX_OPEN_FILES)
    options = {"maxRecordsPerFile": ROWS_PER_FILE}
    dtypes = {dtype for name, dtype in df.dtypes if name not in partition_by}
    if "string" in dtypes and "binary" not in dtypes:
        options |= _TEXT_OPTIONS
    df.write.mode(mode).options(**options).partitionBy(*partition_by).parquet(path)
