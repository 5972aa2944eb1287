"""A Parquet table store with atomic multi-table commits.

Spark writes every change to a new folder. A small release manifest then lists the folders that make
up each table, and readers use the latest release::

    <location>/releases/00000007.json
    <location>/<table>/write=<id>/[<partition column>=<value>/]*.parquet

Files are never overwritten or deleted, so partial writes from a failed job are invisible to readers
and running queries keep their input files. A store supports one writer at a time.
"""

import contextlib
import copy
import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.concurrency import run_concurrently
from starloom.filesystem import SharedPath
from starloom.operators.joins import union_all
from starloom.operators.keyed import latest_per_key, upsert
from starloom.parquet import write_parquet
from starloom.scratch import create_scratch_folder

# Maximum number of upserts merged on read. Exceeding it triggers compaction.
MAX_PENDING_UPSERTS = 8


@dataclass
class StoredTable:
    ddl: str
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    upsert_key: str | None = None
    upserts: list[str] = field(default_factory=list)


class TableStore:
    """Versioned tables at a location, pinned to the latest release as of the last refresh.

    ``notes`` is committed atomically with the tables. Jobs checkpoint their progress there, such as
    the last applied batch, to keep it consistent with the data.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        """Open the store at ``location``, defaulting to a temporary store in a scratch folder."""
        self.spark = spark
        self._root = SharedPath(
            spark, location or create_scratch_folder(spark, "tables")
        )
        self.location = str(self._root)
        self._changing = False
        release_files = (self._root / "releases").children()
        self.release = (
            int(release_files[-1].removesuffix(".json")) if release_files else 0
        )
        self.refresh()

    def refresh(self) -> None:
        """Load the latest release."""
        while self._release_file(self.release + 1).exists():
            self.release += 1
        manifest = (
            json.loads(self._release_file(self.release).read_text())
            if self.release
            else {}
        )
        self.notes: dict[str, object] = manifest.get("notes", {})
        self.tables = {
            name: StoredTable(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def snapshot(self) -> "TableStore":
        """Return a point-in-time snapshot for reading, isolated from later changes."""
        store_copy = copy.copy(self)
        store_copy.tables, store_copy.notes = copy.deepcopy((self.tables, self.notes))
        return store_copy

    @contextlib.contextmanager
    def change(self) -> Iterator[None]:
        """Run the block as a transaction: commit all writes on exit, or roll back if it raises.

        Nested blocks join the outer transaction. The commit fails if another writer commits first.
        """
        if self._changing:
            yield
            return
        self.refresh()
        previous_manifest = self._as_json()
        self._changing = True
        try:
            yield
            if (manifest := self._as_json()) != previous_manifest:
                self._release_file(self.release + 1).create_text(manifest)
        finally:
            self._changing = False
            self.refresh()
        self._after_change()

    def is_loaded(self, name: str) -> bool:
        """Return whether a table has been written to, rather than only declared."""
        return name in self.tables and bool(
            self.tables[name].folders or self.tables[name].upserts
        )

    def read(self, name: str) -> DataFrame:
        table = self.tables[name]
        base_df = self._read_folders(name, table.folders)
        if not table.upserts:
            return base_df
        upsert_dfs = [
            self._read_folders(name, [folder]).withColumn("_order", lit(order))
            for order, folder in enumerate(table.upserts)
        ]
        latest_df = latest_per_key(
            union_all(upsert_dfs), [table.upsert_key], ["_order"]
        )
        return upsert(base_df, latest_df.drop("_order"), [table.upsert_key])

    def create_if_missing(
        self, name: str, ddl: str, partition_by: str | None = None
    ) -> None:
        self.tables.setdefault(name, StoredTable(ddl, partition_by))

    def drop(self, *names: str) -> None:
        """Drop tables from the next release if they exist, without deleting their files."""
        for name in names:
            self.tables.pop(name, None)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        folders = self._write(name, df, partition_by)
        self.tables[name] = StoredTable(df.schema.toDDL(), partition_by, folders)

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Replace multiple tables in one transaction, writing them concurrently."""
        with self.change():
            run_concurrently(
                self.spark, [partial(self.replace, *table) for table in tables.items()]
            )

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows to a table. ``partition_by`` applies only if this creates the table."""
        self.create_if_missing(name, df.schema.toDDL(), partition_by)
        table = self.tables[name]
        table.folders += self._write(name, df, table.partition_by)

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
        table = self.tables[name]
        new_folders = self._write(name, df, table.partition_by)
        replaced_partitions = {_get_partition(folder) for folder in new_folders}
        retained_folders = [
            folder
            for folder in table.folders
            if _get_partition(folder) not in replaced_partitions
        ]
        table.folders = retained_folders + new_folders

    def upsert(self, name: str, df: DataFrame, key: str) -> None:
        """Upsert whole rows by a unique, non-null ``key``, writing only the incoming rows."""
        self.create_if_missing(name, df.schema.toDDL())
        table = self.tables[name]
        table.upsert_key = key
        table.upserts += self._write(name, df, None)
        if len(table.upserts) > MAX_PENDING_UPSERTS:
            self.compact(name)

    def compact(self, name: str) -> None:
        """Compact a table fragmented by many small writes into evenly sized files."""
        partition_by = self.tables[name].partition_by
        partition_columns = [partition_by] if partition_by else []
        self.replace(
            name, self.read(name).hint("rebalance", *partition_columns), partition_by
        )

    def unused_folders(self) -> list[str]:
        """List write folders unreferenced by this release. Delete them only when no job is running."""
        referenced_folders = {
            f"{name}/{folder.partition('/')[0]}"
            for name, table in self.tables.items()
            for folder in table.folders + table.upserts
        }
        existing_folders = {
            f"{name}/{folder}"
            for name in self._root.children()
            for folder in (self._root / name).children()
            if folder.startswith("write=")
        }
        return [
            f"{self.location}/{folder}"
            for folder in sorted(existing_folders - referenced_folders)
        ]

    def _after_change(self) -> None:
        """Hook called after a transaction completes successfully."""

    def _release_file(self, release: int) -> SharedPath:
        return self._root / f"releases/{release:08d}.json"

    def _as_json(self) -> str:
        tables = {name: asdict(table) for name, table in self.tables.items()}
        return json.dumps({"tables": tables, "notes": self.notes})

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        base_path = f"{self.location}/{name}"
        reader = self.spark.read.schema(self.tables[name].ddl)
        if not folders:
            return reader.parquet()
        paths = [f"{base_path}/{folder}" for folder in folders]
        return reader.option("basePath", base_path).parquet(*paths).drop("write")

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> list[str]:
        if not self._changing:
            raise RuntimeError(f"{name} can only be written inside a change() block")
        folder = f"write=w{uuid.uuid4().hex}"
        path = self._root / f"{name}/{folder}"
        if partition_by is None:
            write_parquet(df, str(path))
            return [folder]
        write_parquet(df, str(path), [partition_by])
        return [f"{folder}/{partition}" for partition in path.children()]


def _get_partition(folder: str) -> str:
    return folder.partition("/")[2]


def publish_table(
    df: DataFrame, location: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Replace a table in the store and return a DataFrame that reads the committed data."""
    store = TableStore(df.sparkSession, location)
    with store.change():
        store.replace(name, df, partition_by)
    return store.read(name).select(*df.columns)
