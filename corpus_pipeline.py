"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the corpus directory, which
contains the labelled training data and the benchmark. Every stage except the last returns a subset
of its input rows and preserves all input columns, regardless of their names. Null text is treated
as an empty string, and empty input produces empty output. The filters treat duplicate rows
identically, and the deduplication stage then keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import queries
from starloom.llm.corpus import read_table
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.scratch import create_scratch_folder, scratch_scope


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    score = queries.train_quality_model(spark, sf_dir).score("text")
    return docs.where(score >= queries.DECISION_THRESHOLD)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    score = queries.train_toxicity_model(spark, sf_dir).score("text")
    return docs.where(score < queries.DECISION_THRESHOLD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest doc_id in each near-duplicate cluster.

    Uses 5-word shingles and a similarity threshold of 0.8. Documents with no words or a null id are
    never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage. Rows with a null id are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids``, ``n_tokens`` and ``decoded`` text."""
    return queries.encode_and_decode(docs)


PIPELINE_STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet to ``<target>/<stage name>``, which the next stage reads. ``target``
    defaults to a scratch directory. A stage's own scratch tables are cleaned up when it finishes.
    """
    target = target or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
