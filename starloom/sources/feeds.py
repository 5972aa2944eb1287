"""Staged feeds: typed copies of source system exports, with no constraints enforced."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, xxhash64

from starloom.schemas import FEEDS, Table


def read_staged(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<folder>/<table name>.parquet`` with the table's declared schema."""
    return spark.read.schema(table.ddl).parquet(f"{folder}/{table.name}.parquet")


def read_landed_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Recursively read files of up to 2 GB each as ``FEED_FILES`` or ``FEED_BUNDLES`` rows.

    Each file's ID is a hash of its path and modification time, so it is stable across reads.
    """
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    file_id = xxhash64("path", "modificationTime")
    file_name = substring_index("path", "/", -1)
    received_at = col("modificationTime").cast("timestamp_ntz")
    return files_df.select(file_id, file_name, received_at, "content").toDF(
        *table.columns
    )


class Feeds:
    """The four input feeds of a warehouse load, each opened lazily on first access."""

    def __init__(self, open_feed: Callable[[str], DataFrame]):
        self.open = functools.cache(open_feed)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(lambda feed: read_staged(spark, folder, FEEDS[feed]))

    @classmethod
    def of(cls, **feed_dfs: DataFrame) -> "Feeds":
        return cls(feed_dfs.__getitem__)

    def replacing(self, **overrides: DataFrame) -> "Feeds":
        return Feeds(
            lambda feed: overrides[feed] if feed in overrides else self.open(feed)
        )

    @property
    def transactions(self) -> DataFrame:
        return self.open("transactions")

    @property
    def customers(self) -> DataFrame:
        return self.open("customers")

    @property
    def articles(self) -> DataFrame:
        return self.open("articles")

    @property
    def weather(self) -> DataFrame:
        return self.open("weather")
