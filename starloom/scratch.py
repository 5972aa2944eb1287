"""Intermediate results persisted to shared storage so they survive executor loss."""

import contextlib
import functools
import tempfile
from collections.abc import Iterator
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from starloom.filesystem import SharedPath, TemporaryFolder
from starloom.parquet import write_parquet

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch scope", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts until the end of the enclosing ``scratch_scope``, or else of the application.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _local_scratch_root()
    folder = TemporaryFolder(spark, root, f"starloom-{label}")
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return str(folder)


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="starloom-")


@contextlib.contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. Its results must not depend on them."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(
    df: DataFrame, label: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, enables column pruning downstream, and gives the planner accurate
    size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, label)
    write_parquet(df, folder, partition_by, mode="append")
    return spark.read.schema(df.schema).parquet(folder)


def was_freed(materialized_df: DataFrame) -> bool:
    """Return whether a scratch table has been deleted because its scope exited."""
    files = materialized_df.inputFiles()
    return not (
        files and SharedPath(materialized_df.sparkSession, unquote(files[0])).exists()
    )
