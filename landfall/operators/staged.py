"""Read and inspect the lines of a staging area."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.columns import prepend_key_hash, with_column_no_pushdown
from landfall.functions.json_text import is_json_object, parse_fields
from landfall.functions.routing import (
    DELETE,
    FILE_SUFFIX,
    FOLDER_PREFIX,
    KEY_SEPARATOR,
    ROW_CHANGE_TYPES,
)
from landfall.functions.table_columns import project_fields
from landfall.operators.envelopes import field, build_row_schema
from landfall.operators.merge import (
    KEY,
    MERGE_KEY,
    USUAL_IDENTITY,
    VERSION,
    Identity,
    first_per_key,
    last_per_key,
    build_merge_key,
)
from landfall.runtime import collect_metadata, materialize

STAGING_ORDER = ("batch_no", "file_name", "line_no")
STORED = "stored"


def is_pending_line() -> Column:
    """Check whether an archived line belongs to a completed text file in a key folder."""
    return F.col("dir_name").startswith(FOLDER_PREFIX) & F.col("file_name").endswith(
        FILE_SUFFIX
    )


def folder_key() -> Column:
    """Extract the raw value after ``key=`` from an archived line's folder name."""
    return F.substr("dir_name", F.lit(len(FOLDER_PREFIX) + 1))


def waiting_lines(archived: DataFrame, stage_keys: Sequence[str] = ()) -> DataFrame:
    """Return the pending lines, optionally limited to ``stage_keys``, and add ``stage_key``."""
    if stage_keys:
        archived = archived.filter(
            F.col("dir_name").isin([FOLDER_PREFIX + k for k in stage_keys])
        )
    return archived.filter(is_pending_line()).withColumn("stage_key", folder_key())


def filter_by_change_type(lines: DataFrame, change_type: str) -> DataFrame:
    """Return the lines whose ``stage_key`` ends with the given change type."""
    return lines.filter(F.col("stage_key").endswith(KEY_SEPARATOR + change_type))


def is_json_object_line() -> Column:
    """Check whether ``line_text`` is exactly one JSON object."""
    return is_json_object(F.col("line_text"))


def list_batch_numbers(archived: DataFrame) -> list[int]:
    """List the distinct batch numbers of the archived lines, in ascending order."""
    batches = collect_metadata(archived.select("batch_no").distinct(), "staged batches")
    return sorted(row.batch_no for row in batches)


def parse_lines(lines: DataFrame, fields: Sequence[str] | None = ()) -> DataFrame:
    """Parse each line's id, updatetime and extra ``fields``; null unless it is a JSON object."""
    parsed = with_column_no_pushdown(
        lines, "fields", parse_fields(F.col("line_text"), build_row_schema(fields))
    )
    return parsed.select("*", field(KEY), field(VERSION))


def parse_staged_rows(lines: DataFrame, fields: Sequence[str] | None = ()) -> DataFrame:
    """Parse lines and keep those that are JSON objects."""
    return parse_lines(lines, fields).filter(F.col("fields").isNotNull())


def materialize_latest_updates(
    df: DataFrame,
    schema: StructType,
    per: Sequence[str] = (),
    identity: Identity = USUAL_IDENTITY,
) -> DataFrame:
    """Materialize the latest staged row for each key, projected to ``schema``.

    Versions are compared as strings, and ties go to the row staged last. If ``per`` is given, rows
    are deduplicated within each group of those columns, and the table is partitioned by them.
    """
    tiebreakers = [name for name in STAGING_ORDER if name not in per]
    row = F.struct(*project_fields(schema)).alias("row")
    key = build_merge_key([F.col("fields")[name] for name in identity.keys])
    candidates = df.select(
        *per, key, field(identity.version).alias(VERSION), *tiebreakers, row
    )
    latest = last_per_key(candidates, [*per, MERGE_KEY], [VERSION, *tiebreakers])
    return materialize(latest.select("row.*", *per), partition_by=per)


def get_latest_versions(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each id's latest version across stored rows and staged inserts, updates and deletes.

    Unlike an upsert, this never lets an older version overwrite a newer one, so folders can be
    applied late and in any order. For equal updatetimes the precedence is delete, update, insert,
    then the stored row. ``origin``, ``file_name`` and ``line_no`` identify each result's source.
    """
    origin = F.substring_index("stage_key", KEY_SEPARATOR, -1).alias("origin")
    candidates = (
        staged.select(*project_fields(target.schema), origin, *STAGING_ORDER)
        .unionByName(
            target.withColumn("origin", F.lit(STORED)), allowMissingColumns=True
        )
        .withColumn(
            "rank",
            F.array_position(F.lit([STORED, *ROW_CHANGE_TYPES]), F.col("origin")),
        )
    )
    latest = last_per_key(candidates, [KEY], [VERSION, "rank", *STAGING_ORDER])
    return latest.filter(F.col("origin") != DELETE).drop("rank", "batch_no")


def list_files(lines: DataFrame) -> DataFrame:
    """Count the lines and bytes of each file, including newlines."""
    return lines.groupBy("stage_key", "file_name").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line_text") + 1).alias("byte_count"),
    )


def deduplicate_by_field(df: DataFrame, field_name: str) -> DataFrame:
    """Deduplicate each folder's staged rows by a field, adding the group size as ``row_count``."""
    keys = ["stage_key", field_name]
    line_cols = ["file_name", "line_no", "line_text"]
    candidates = df.select("stage_key", field(field_name), *line_cols)
    deduplicated = first_per_key(
        candidates, keys, line_cols, F.count("*").alias("row_count")
    )
    return deduplicated.select(*keys, "row_count", *line_cols)


def summarize_merge_readiness(df: DataFrame) -> DataFrame:
    """Count potential merge issues per folder: rows without an id or updatetime, and tied ids.

    An id is tied if distinct lines share its latest updatetime.
    """
    digest = F.sha2("line_text", 256)
    version_stats = df.groupBy(*prepend_key_hash("stage_key", KEY, VERSION)).agg(
        F.count("*").alias("row_count"),
        (F.min(digest) != F.max(digest)).alias("is_tied"),
    )

    def count_nulls(name: str) -> Column:
        return F.sum(F.when(F.col(name).isNull(), F.col("row_count")).otherwise(0))

    id_stats = version_stats.groupBy("stage_key", KEY).agg(
        F.sum("row_count").alias("row_count"),
        count_nulls(VERSION).alias("no_updatetime"),
        F.max_by("is_tied", VERSION).alias("is_tied"),
    )
    return (
        id_stats.groupBy("stage_key")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_nulls(KEY).alias("no_id"),
            F.sum("no_updatetime").alias("no_updatetime"),
            F.count_if(F.col("is_tied") & F.col(KEY).isNotNull()).alias("tied_ids"),
        )
        .withColumn("is_ready", (F.col("no_id") == 0) & (F.col("no_updatetime") == 0))
    )


def sample_per_folder(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample rows from each folder, uniformly and without replacement.

    Each row's location is hashed with the seed, and the rows with the lowest hashes are kept. Each
    input partition is sampled first, so a whole folder is never shuffled to a single task.
    """
    order = ["ticket", "file_name", "line_no"]

    def take_sample(candidates: DataFrame, *group_cols: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        return candidates.withColumn("draw_no", rank).filter(
            F.col("draw_no") <= sample_size
        )

    hashed = df.select(
        "stage_key",
        "file_name",
        "line_no",
        "line_text",
        F.xxhash64(F.lit(seed), "stage_key", "file_name", "line_no").alias("ticket"),
        F.spark_partition_id().alias("task"),
    )
    folder_counts = df.groupBy("stage_key").agg(F.count("*").alias("folder_rows"))
    return (
        take_sample(take_sample(hashed, "stage_key", "task"), "stage_key")
        .join(folder_counts, "stage_key")
        .select(
            "stage_key", "draw_no", "file_name", "line_no", "line_text", "folder_rows"
        )
    )
