"""Helpers for reading corpus tables and filtering rows while preserving the input schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, min_by, struct

from starloom.operators.joins import lookup
from starloom.scratch import materialize


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row belongs to ``fold``, based on the CRC-32 of ``doc_id`` as a string."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in ``excluded``.

    Rows are packed into a struct to avoid column name collisions in the join.
    """
    ids = materialize(excluded.select("doc_id"), "unwanted-ids")
    packed = docs.select("doc_id", struct("*").alias("row"))
    return lookup(packed, ids, "doc_id", "left_anti").select("row.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping one row with the smallest ``text``.

    All rows with a null id are kept. Only the ids and the rows with duplicate ids are shuffled.
    """
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = materialize(
        id_counts.where("count > 1").select("doc_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    packed = docs.select("doc_id", struct("*").alias("row"))
    min_row = min_by("row", struct("row.text", col("row").cast("string"))).alias("row")
    deduped = (
        lookup(packed, duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_row)
    )
    return exclude_doc_ids(docs, duplicate_ids).union(deduped.select("row.*"))
