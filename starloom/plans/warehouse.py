"""A published warehouse: star schema tables on shared storage, exposed as catalog views."""

import re
import uuid
from functools import partial
from urllib.parse import unquote

from pyspark.sql import SparkSession

from starloom.concurrency import run_concurrently
from starloom.filesystem import SharedPath
from starloom.operators.keyed import get_rows_to_insert
from starloom.plans.dimensions import build_dim_region
from starloom.plans.fact import SALE_MONTH
from starloom.schemas import (
    DEFAULT_YEAR,
    DIM_REGION,
    FACT_SALES,
    FEEDS,
    STAR_TABLES,
    Table,
)
from starloom.scratch import is_single_machine
from starloom.sources.store import TableStore
from starloom.star import Star

CATALOG_TABLES = (*STAR_TABLES, *FEEDS.values())


class Warehouse(TableStore):
    """A store whose star and staging tables can also be queried as ``<namespace>.<table>``.

    The catalog entries are views, updated non-atomically after a release is published. If a job
    fails at that point, they stay stale until the warehouse is next opened by its namespace.
    ``star()`` always returns a consistent snapshot of a single release.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str | None = None,
        location: str | None = None,
    ):
        """Open a warehouse, which need not exist yet. Nothing is created until a change commits.

        Given only a namespace, the location comes from the catalog or defaults to Spark's warehouse
        folder. With neither argument, the warehouse is temporary and ends with the application.
        """
        if namespace is not None:
            location = _resolve_location(spark, namespace, location)
        self.namespace = namespace or f"starloom_{uuid.uuid4().hex[:12]}"
        self._views: dict[str, str | None] = {}
        super().__init__(spark, location)
        if namespace is not None and self.release:
            self._point_names()

    @classmethod
    def attach(
        cls, spark: SparkSession, namespace: str, location: str | None = None
    ) -> "Warehouse":
        """Register a published warehouse's tables in this session, and switch to its namespace.

        This does not depend on the session that loaded the warehouse, and modifies no data.
        """
        warehouse = cls(spark, namespace, location)
        warehouse._require_fact()
        spark.catalog.setCurrentDatabase(namespace)
        return warehouse

    def star(self, year: int | None = None) -> Star:
        self._require_fact()
        return Star.from_store(self, year)

    def set_up(self, year: int = DEFAULT_YEAR) -> None:
        """Create the namespace and the five typed tables if needed, and insert missing regions."""
        with self.change():
            self.notes.setdefault("year", year)
            fact_ddl = f"{FACT_SALES.ddl}, {SALE_MONTH} smallint"
            self.create_if_missing(FACT_SALES.name, fact_ddl, SALE_MONTH)
            for table in STAR_TABLES:
                self.create_if_missing(table.name, table.ddl)
            regions = build_dim_region(self.spark)
            if self.tables[DIM_REGION.name].folders:
                regions = get_rows_to_insert(
                    self.read(DIM_REGION.name), regions, DIM_REGION.key
                )
                if regions.isEmpty():
                    return
            self.append(DIM_REGION.name, regions)

    def _require_fact(self) -> None:
        if FACT_SALES.name not in self.tables:
            raise FileNotFoundError(
                f"no warehouse has been published as {self.namespace}"
            )

    def _after_change(self) -> None:
        self._point_names()

    def _point_names(self) -> None:
        location = self.location.replace("'", "\\'")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION '{location}'"
        )
        views = {
            f"{self.namespace}.{t.name}": (
                self._view_sql(t) if t.name in self.tables else None
            )
            for t in CATALOG_TABLES
        }
        statements = [
            (
                f"CREATE OR REPLACE VIEW {name} AS {query}"
                if query
                else f"DROP VIEW IF EXISTS {name}"
            )
            for name, query in views.items() - self._views.items()
        ]
        run_concurrently(
            self.spark, [partial(self.spark.sql, sql) for sql in statements]
        )
        self._views = views

    def _view_sql(self, table: Table) -> str:
        metadata = self.tables[table.name]
        types = table.types | (
            {SALE_MONTH: "smallint"} if metadata.partition_by else {}
        )

        def build_scan_sql(folder: str) -> str:
            return f"SELECT {', '.join(types)} FROM parquet.`{self.location}/{table.name}/{folder}`"

        # Star tables never have partition-level overwrites, so each write's folder is read in full.
        write_folders = dict.fromkeys(
            folder.partition("/")[0] for folder in metadata.folders
        )
        null_cols = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items()
        )
        query = (
            " UNION ALL ".join(map(build_scan_sql, write_folders))
            or f"SELECT {null_cols} WHERE false"
        )
        for upsert_sql in map(build_scan_sql, metadata.upserts):
            unchanged_sql = f"SELECT * FROM ({query}) ANTI JOIN ({upsert_sql}) USING ({metadata.upsert_key})"
            query = f"{unchanged_sql} UNION ALL {upsert_sql}"
        return query


def _resolve_location(spark: SparkSession, namespace: str, location: str | None) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*", namespace, re.ASCII):
        raise ValueError(f"{namespace!r} is not a plain namespace name")
    if not spark.catalog.databaseExists(namespace):
        return location or _default_location(spark, namespace)
    catalog_location = str(
        SharedPath(spark, unquote(spark.catalog.getDatabase(namespace).locationUri))
    )
    if location and str(SharedPath(spark, location)) != catalog_location:
        raise ValueError(f"namespace {namespace} already lives at {catalog_location}")
    return catalog_location


def _default_location(spark: SparkSession, namespace: str) -> str:
    """Return a path under Spark's warehouse folder. On a cluster, reject the node-local default."""
    folder = spark.conf.get("spark.sql.warehouse.dir")
    is_default = folder.startswith("file:") and folder.rstrip("/").endswith(
        "/spark-warehouse"
    )
    if is_default and not is_single_machine(spark):
        raise RuntimeError(
            "give a location, or set spark.sql.warehouse.dir to a shared folder"
        )
    return f"{folder}/{namespace}.db"
