"""Queries that run the operators with production settings on the tables in a corpus folder.

The folder holds ``documents``, ``labels`` and ``benchmark`` as Parquet. Large outputs such as token
ids are reported as digests, so that two runs or two engines can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from starloom.llm.bpe import BpeTokenizer
from starloom.llm.corpus import in_fold, read_table
from starloom.llm.decontamination import flag_contaminated
from starloom.llm.language_model import compute_backoff_scores
from starloom.llm.minhash import SimilarityConfig
from starloom.llm.near_duplicates import cluster_near_duplicates
from starloom.llm.pieces import resolve_tokenizer_path
from starloom.llm.quality import QualityModel, fit_quality_by_id
from starloom.llm.token_counts import TokenCounter
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.llm.toxicity import ToxicityModel, fit_toxicity
from starloom.scratch import create_scratch_folder

BPE_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
CONTEXT_TOKENS = 4096
DECISION_THRESHOLD = 0.5
# For each classifier, the fold whose labels are held out of training and the number of folds.
QUALITY_HOLD_OUT = (1, 3)
TOXICITY_HOLD_OUT = (0, 5)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a similarity threshold of 0.85."""
    docs = read_table(spark, folder, "documents")
    return cluster_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that each document contains, verbatim or re-parameterised."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def compute_trigram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's stupid-backoff score from the trigram counts of all other documents."""
    return compute_backoff_scores(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    score = train_quality_model(spark, folder).score("text")
    return _predict_labels(
        read_table(spark, folder, "documents"), score, in_fold(*QUALITY_HOLD_OUT)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    score = train_toxicity_model(spark, folder).score("text")
    return _predict_labels(
        read_table(spark, folder, "documents"), score, in_fold(*TOXICITY_HOLD_OUT)
    )


def build_token_file_index(
    spark: SparkSession,
    folder: str,
    output_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    output_path = output_path or f"{create_scratch_folder(spark, 'token-files')}/tokens"
    docs = read_table(spark, folder, "documents")
    write_token_files(
        docs, output_path, resolve_tokenizer_path(BPE_VOCABULARY, tokenizer_dir), END_ID
    )
    stored_tokens = read_token_files(spark, output_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def compute_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counter = TokenCounter(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    counts = read_table(spark, folder, "documents").select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        counter.count("text").alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train with the documents labelled good as positives and the whole corpus as unlabelled."""
    labels = read_table(spark, folder, "labels").where(~in_fold(*QUALITY_HOLD_OUT))
    return fit_quality_by_id(
        read_table(spark, folder, "documents"), labels.where("quality = 1")
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    labels = read_table(spark, folder, "labels").where(~in_fold(*TOXICITY_HOLD_OUT))
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, ``n_tokens`` and ``decoded`` text."""
    bpe = BpeTokenizer(resolve_tokenizer_path(BPE_VOCABULARY, tokenizer_dir))
    tokenized = docs.select("doc_id", bpe.round_trip("text").alias("coded")).select(
        "doc_id", "coded.*"
    )
    return tokenized.withColumn("n_tokens", size("ids").cast("long"))


def _predict_labels(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )
