"""Inspect and maintain the staging area stored in a data folder as ``staged_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.batch.text_files import compact_folders, copy_lines
from landfall.functions.routing import UPDATE
from landfall.operators import staged
from landfall.runtime import resolve_output_folder
from landfall.sinks.tables import DEFAULT_FILE_COUNT
from landfall.sinks.text import write_lines
from landfall.sources.data_folder import STAGED_LINES, read_staged_lines, read_table
from landfall.sources.staging_area import read_staging_area


def discover_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending staged files with their line and byte counts."""
    return staged.list_files(
        staged.waiting_lines(read_table(spark, data_dir, STAGED_LINES))
    )


def copy_text_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all staged lines as text files, back up the folder, and read the backup."""
    out = resolve_output_folder(spark, out_dir)
    write_lines(
        read_table(spark, data_dir, STAGED_LINES).select("line_text"), out / "lines"
    )
    copy_lines(out / "lines", out / "backup")
    return spark.read.text((out / "backup").path).toDF("line_text")


def compact_staged_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files: int = DEFAULT_FILE_COUNT,
    file_bytes: int | None = None,
) -> DataFrame:
    """Compact each folder's small files and return file, line and byte counts.

    If ``file_bytes`` is set, that target size determines the file count instead of ``max_files``.
    """
    compacted_dir = resolve_output_folder(spark, out_dir) / "compacted"
    lines = staged.waiting_lines(read_table(spark, data_dir, STAGED_LINES))
    compact_folders(lines, compacted_dir, max_files, file_bytes)
    before = lines.groupBy("stage_key").agg(
        F.count_distinct("file_name").alias("files_before")
    )
    after = (
        staged.list_files(read_staging_area(compacted_dir))
        .groupBy("stage_key")
        .agg(
            F.count("*").alias("files_after"),
            F.sum("line_count").alias("line_count"),
            F.sum(F.col("byte_count") - F.col("line_count")).alias("byte_count"),
        )
    )
    return before.join(after, "stage_key", "left")


def one_row_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged rows by ``name`` within each folder.

    Rows without a name form one group. ``row_count`` is the group size before deduplication.
    """
    lines = staged.waiting_lines(read_staged_lines(spark, data_dir))
    return staged.deduplicate_by_field(
        staged.parse_staged_rows(lines, ["name"]), "name"
    )


def check_merge_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which UPDATE folders can be merged: those with an id and updatetime in every row.

    ``tied_ids`` reports ids whose latest updatetime is shared by different lines.
    """
    lines = staged.filter_by_change_type(
        staged.waiting_lines(read_staged_lines(spark, data_dir)), UPDATE
    )
    return staged.summarize_merge_readiness(staged.parse_staged_rows(lines))


def sample_rows_per_folder(
    spark: SparkSession, data_dir: str, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample from each folder to preview pending rows."""
    lines = staged.waiting_lines(read_staged_lines(spark, data_dir))
    return staged.sample_per_folder(staged.parse_staged_rows(lines), sample_size, seed)
