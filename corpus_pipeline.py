"""Corpus pipeline: quality filtering, line and near-dedup, decontamination and BPE encoding.

Each stage consumes the previous stage's output. All stages except the last preserve their input
columns, regardless of name, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import bpe, decontamination, line_dedup, near_dedup, quality
from landfall.llm.corpus import stored
from landfall.llm.jobs import TOKENIZER_FILE
from landfall.runtime import resolve_output_folder
from landfall.sources.data_folder import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule (e.g. null or empty text) or per-group thresholds."""
    return quality.drop_low_quality(docs)


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents with no lines left.

    Rows with the same id and text are returned once. ``n_chars`` is recomputed if present.
    """
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Null and empty texts form one cluster."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Keep null and empty texts."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null text) and the SHA-256 of the decoded text."""
    encoded_df = bpe.encode_documents(
        docs, bpe.read_tokenizer(TOKENIZER_FILE), with_decoded=True
    )
    return encoded_df.select(
        "doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_duplicate_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on a data folder's documents, writing each stage's output under its name."""
    out = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), (out / name).path)
    return docs
