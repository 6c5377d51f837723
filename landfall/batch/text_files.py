"""Maintenance utilities to restore, copy and compact folders of text files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.folder_names import (
    is_valid_raw_key,
    encode_partitioned_line,
    encode_staged_line,
)
from landfall.functions.routing import FOLDER_PREFIX
from landfall.location import Location
from landfall.operators.staged import is_pending_line, waiting_lines
from landfall.runtime import collect_metadata
from landfall.sinks.tables import BATCH, assign_batch_number
from landfall.sinks.text import (
    isolate_bom_lines,
    escape_leading_bom,
    exclude_bom_lines,
    write_lines,
)


def replace_line_feeds(col_name: str) -> Column:
    """Replace line feeds with carriage returns so that a value stays on one staged line.

    Line feed is the only line separator in staged files. A carriage return has the same byte
    length, and JSON treats the two alike.
    """
    return F.replace(col_name, F.lit("\n"), F.lit("\r")).alias(col_name)


def restore_staging_area(
    archive_df: DataFrame,
    area: Location,
    stage_key: str | None = None,
    keep_order: bool = False,
) -> int:
    """Restore archived lines to a staging area as one batch, optionally for a single key.

    Returns the batch number: identical input reuses its number, and new input gets the next one.
    Key folders keep their archived names. Lines from incomplete files and unrecognized folders go
    to ``unstaged``, which loaders ignore. Spark generates new file names; with ``keep_order``, file
    names and lines preserve the archived sort order, which merges need to break ties.
    """
    pending_df = waiting_lines(archive_df, [] if stage_key is None else [stage_key])
    batch = assign_batch_number(pending_df, area / "_deliveries")
    key = F.col("stage_key")
    sort_cols = ["batch_no", "file_name", "line_no"]
    lines = pending_df.select(
        *encode_staged_line(
            key, replace_line_feeds("line_text"), is_valid_raw_key(key)
        ),
        *sort_cols,
    )
    # Spark escapes partition values, so partition by digest and rename the folders afterwards.
    lines = lines.withColumn("digest", F.sha2("key", 256))
    partitions = collect_metadata(
        lines.select("digest", "key").distinct(), "staging folders"
    )
    non_bom_df = exclude_bom_lines(lines)
    if keep_order:
        non_bom_df = non_bom_df.repartitionByRange(
            "digest", *sort_cols
        ).sortWithinPartitions("digest", *sort_cols)
    output_df = non_bom_df.select("digest", "line_text").union(
        isolate_bom_lines(lines.select("digest", "line_text"))
    )
    with (area / f"{BATCH}={batch}").drafting() as temp_dir:
        output_df.write.option("maxRecordsPerFile", 0).partitionBy("digest").text(
            temp_dir.path
        )
        for partition in partitions:
            (temp_dir / (FOLDER_PREFIX + partition.key)).publish(
                temp_dir / f"digest={partition.digest}"
            )
        if stage_key is None:
            write_lines(
                archive_df.filter(~is_pending_line()).select("line_text"),
                temp_dir / "unstaged",
            )
    return batch


def copy_lines(source: Location, target: Location) -> None:
    """Copy a folder of text files line by line into a new folder."""
    write_lines(source.spark.read.text(source.path, recursiveFileLookup=True), target)


def compact_folders(
    lines: DataFrame, target: Location, max_files: int, file_bytes: int | None = None
) -> None:
    """Compact staged lines into a new staging area with at most ``max_files`` files per folder.

    Each file is written by a single task. For large folders, set ``file_bytes`` instead: each
    folder's file count is then derived from that approximate target size.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    num_tasks = max(max_files, lines.sparkSession.sparkContext.defaultParallelism)
    num_files = F.lit(max_files)
    if file_bytes is not None:
        required_files = F.ceil(
            F.sum(F.octet_length("line_text") + 1) / file_bytes
        ).alias("files")
        file_counts_df = (
            lines.groupBy("stage_key").agg(required_files).filter("files > 1")
        )
        large_folders = collect_metadata(file_counts_df, "large folders")
        file_count_by_key = F.create_map(
            *(F.lit(value) for row in large_folders for value in row)
        ).cast("map<string,int>")
        num_files = F.coalesce(file_count_by_key[F.col("stage_key")], F.lit(1))
        num_tasks += sum(row.files for row in large_folders)

    # Salt each key across a contiguous range of tasks; each task writes one file per folder.
    salt = F.pmod(F.xxhash64("file_name", "line_no"), num_files)
    task_id = (
        F.pmod(F.hash("stage_key") + salt, F.lit(num_tasks)).cast("int").alias("task")
    )
    row_num = F.row_number().over(Window.partitionBy("key", "task").orderBy("task"))
    repartitioned_df = (
        lines.withColumn("line_text", replace_line_feeds("line_text"))
        .select(*encode_partitioned_line(), task_id)
        .repartitionById(num_tasks, "task")
        .select("key", escape_leading_bom(row_num == 1))
    )
    with target.drafting_new() as temp_dir:
        repartitioned_df.write.option("maxRecordsPerFile", 0).partitionBy("key").text(
            temp_dir.path
        )
