"""Exactly-once processing of a stream's micro-batches.

Jobs keep their state in stored tables. There is no watermark or state expiry, so late rows are
never dropped, and joins within a batch get the same skew handling as in a full load.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.filesystem import SharedPath
from starloom.schemas import Table
from starloom.scratch import scratch_scope
from starloom.sources.store import TableStore

BatchJob = Callable[[TableStore, DataFrame], None]

# Limits the data reprocessed after a failure and the scratch space needed per batch.
BYTES_PER_BATCH = 64 * 2**30


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(folder)


def read_staged_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream a folder's staged table. The path is a glob, so it can also match a single file."""
    return read_folder_stream(spark, f"{folder}/{{{table.name}.parquet}}", table)


def start(
    stream: DataFrame,
    job: BatchJob,
    store: TableStore,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume ``job`` on a trigger interval such as ``"5 minutes"``, or until caught up.

    Spark replays a batch if the query stopped before committing it. The batch id is published
    atomically with the batch's writes, so a batch that was already applied is skipped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            (SharedPath(store.spark, checkpoint) / "metadata").read_text()
        )["id"]
        progress_key = f"last batch of stream {query_id}"
        with scratch_scope(), store.change():
            if batch_id > store.notes.get(progress_key, -1):
                job(store, batch)
                store.notes[progress_key] = batch_id

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()


def catch_up(
    stream: DataFrame, job: BatchJob, store: TableStore, table_name: str
) -> None:
    """Run ``job`` on all data that has arrived since the last checkpoint for ``table_name``.

    The checkpoint is stored alongside the tables, so the next run resumes an interrupted one.
    """
    start(
        stream, job, store, f"{store.location}/_checkpoints/{table_name}"
    ).awaitTermination()
    if table_name not in store.tables:
        # An empty stream triggers no batches, so run an empty one to create the job's tables.
        with scratch_scope(), store.change():
            job(store, store.spark.read.schema(stream.schema).parquet())
