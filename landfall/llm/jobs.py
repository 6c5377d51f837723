"""Predefined corpus jobs, each applying one operator to full tables in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (
    bpe,
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    quality,
    secret_scan,
    toxicity,
    warc,
    warc_files,
)
from landfall.llm.corpus import is_held_out
from landfall.runtime import resolve_output_folder
from landfall.sources.data_folder import read_table, repartition_for_parsing

TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams."""
    index = decontamination.build_index(read_documents(spark, data_dir))
    report = decontamination.measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def remove_fuzzy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return line_dedup.dedupe_lines(read_documents(spark, data_dir))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and its language and source thresholds."""
    return quality.evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document using patterns and formats learned from their matches.

    Offsets refer to the full match, so the span of an assignment starts at its keyword.
    """
    docs = read_documents(spark, data_dir)
    scan_results = secret_scan.scan_secrets(
        docs, secret_scan.learn_formats(secret_scan.label_tokens(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def add_sort_key(span: Column) -> Column:
        rank = F.array_position(
            F.lit([*secret_scan.PATTERNS, secret_scan.LEARNED]), span.kind
        )
        return F.struct(
            span.match_start.alias("start"), rank.alias("rank"), span.alias("span")
        )

    def serialize_spans(spans: Column) -> Column:
        matches = F.sort_array(F.transform(spans, add_sort_key))
        parts = F.transform(
            matches,
            lambda match: F.concat_ws(
                ":", match.span.kind, match.start, match.span.end
            ),
        )
        return F.array_join(parts, ",")

    return scan_results.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(serialize_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(F.col("doc_id"))
    model = language_id.fit_language_model(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag one per cluster to keep."""
    clusters = near_dedup.classify_near_duplicates(read_documents(spark, data_dir))
    return clusters.select("doc_id", "class_id", "class_size", "kept")


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store pages in a content-addressed archive, export it as WARC and read back the metadata."""
    output_folder = resolve_output_folder(spark, out_dir)
    archive = warc.ContentArchive(output_folder / "archive")
    archive.store_pages(read_table(spark, data_dir, "pages"))
    warc_files.write_warc(archive.records(), output_folder / "warc")
    return warc.extract_page_metadata(warc_files.read_warc(output_folder / "warc"))


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on two thirds of the labels and score all documents."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    tokenizer = bpe.read_tokenizer(TOKENIZER_FILE, tokenizer_dir)
    return bpe.encode_documents(docs, tokenizer, packed=True, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
