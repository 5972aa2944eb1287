from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from starloom.concurrency import run_concurrently
from starloom.filesystem import SharedPath
from starloom.scratch import create_scratch_folder, scratch_scope
from starloom.sources.store import MAX_PENDING_UPSERTS, TableStore
from tests.support import rows_of, settings


def test_transaction_is_atomic(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(ZeroDivisionError), store.change():
        store.replace("a", spark.range(5))
        assert store.read("a").count() == 5
        assert TableStore(spark, str(tmp_path)).read("a").count() == 1
        store.replace("b", spark.range(1 // 0))
    assert (store.release, store.read("a").count()) == (1, 1)
    (orphaned_folder,) = store.unused_folders()
    assert spark.read.parquet(orphaned_folder).count() == 5


def test_readers_have_snapshot_isolation(spark):
    store = TableStore(spark)
    store.replace_all({"a": spark.range(1)})
    snapshot_df = store.read("a")
    store.replace_all({"a": spark.range(5)})
    assert (snapshot_df.count(), store.read("a").count()) == (1, 5)


def test_conflicting_concurrent_commit_is_rejected(spark):
    store = TableStore(spark)
    with pytest.raises(FileExistsError), store.change():
        store.replace("a", spark.range(1))
        TableStore(spark, store.location).replace_all({"a": spark.range(5)})
    assert store.read("a").count() == 5


def test_writes_require_transaction(spark):
    store = TableStore(spark)
    with pytest.raises(RuntimeError, match="change"):
        store.replace("a", spark.range(1))
    store.replace_all({"a": spark.range(1)})
    assert store.is_loaded("a")


def test_upserts_apply_in_order_and_are_compacted(spark):
    store, expected = TableStore(spark), {}
    for version in range(MAX_PENDING_UPSERTS + 2):
        with store.change():
            updates_df = spark.range(version, version + 3, numPartitions=1)
            store.upsert("a", updates_df.withColumn("version", lit(version)), "id")
        expected |= dict.fromkeys(range(version, version + 3), version)
        assert sorted(rows_of(store.read("a"))) == sorted(expected.items())
    assert len(store.tables["a"].upserts) == 1


def test_scratch_folder_is_created_in_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            folder = create_scratch_folder(spark, "test")
    assert Path(folder.removeprefix("file:")).parent == tmp_path


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        (scoped_folder,) = run_concurrently(
            spark, [lambda: create_scratch_folder(spark, "test")]
        )
        assert SharedPath(spark, scoped_folder).exists()
    assert (
        SharedPath(spark, unscoped_folder).exists()
        and not SharedPath(spark, scoped_folder).exists()
    )
