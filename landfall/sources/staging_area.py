"""Read a staging area: JSON Lines text files in ``key=<stage key>`` partition folders.

Key partitions are either at the root of the area, as written by the staging stream, or nested under
one ``landed_batch=<n>`` partition per batch, as in an error area.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from landfall.functions.folder_names import HASHED_PREFIX, decode_staged_line, unescape
from landfall.functions.routing import FILE_SUFFIX, FOLDER_PREFIX
from landfall.location import Location
from landfall.runtime import create_empty_df
from landfall.sinks.tables import BATCH

FILE_SCHEMA = "file_path string, modified_ms bigint"

_SINK_MANIFEST = "_spark_metadata"
_HIDDEN_PREFIXES = ("_", ".")
_LINE_SCHEMA = (
    "folder_key string, stage_key string, file_name string, batch_no bigint, "
    "line_no struct<split:bigint,row:bigint>, line_text string"
)


def read_staging_area(area: Location, stage_key: str | None = None) -> DataFrame:
    """Read lines from the ``.txt`` files in all key partitions, or only that of ``stage_key``.

    Other folders and files are ignored, and a missing area returns an empty DataFrame. If the area
    has a file sink manifest, only committed files are read. Spark skips files whose names start
    with ``_`` or ``.``; use :func:`list_hidden_staged_files` to find them.

    ``folder_key`` is the raw partition value after ``key=``, and ``stage_key`` is its
    percent-decoded form. Sort by ``batch_no``, ``file_name`` and ``line_no`` to get staging order.
    Without batch partitions, ``batch_no`` is the file's modification time. ``line_no`` is only a
    sort key within a file, because consecutive line numbers would require a shuffle.
    """
    return _read_lines(area.spark, _matching_glob_patterns(area), stage_key)


def read_staged_files(
    spark: SparkSession, paths: Sequence[str], stage_key: str | None = None
) -> DataFrame:
    """Like :func:`read_staging_area`, but read only the given files without listing the area."""
    return _read_lines(
        spark, [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths], stage_key
    )


def list_staged_files(area: Location, stage_key: str | None = None) -> DataFrame:
    """List the files that :func:`read_staging_area` would read, without opening them."""
    patterns = _matching_glob_patterns(area)
    if not patterns:
        return create_empty_df(area.spark, FILE_SCHEMA)
    # The file sink manifest still lists processed files that their owner has since deleted.
    files = _reader(area.spark).load(patterns, "binaryFile", ignoreMissingFiles=True)
    path = unescape(F.col("_metadata.file_path")).alias("file_path")
    return _filter_files_by_key(files, stage_key).select(
        path, _modification_time_ms().alias("modified_ms")
    )


def list_hidden_staged_files(area: Location) -> Iterator[Location]:
    """Yield the staged files that Spark skips because their names start with ``_`` or ``.``."""
    if not (area / _SINK_MANIFEST).exists():
        for folder_glob in _key_folder_globs(area):
            yield from (
                folder_glob / f"[{''.join(_HIDDEN_PREFIXES)}]*{FILE_SUFFIX}"
            ).matches()


def _read_lines(
    spark: SparkSession, patterns: list[str], stage_key: str | None
) -> DataFrame:
    if not patterns:
        return create_empty_df(spark, _LINE_SCHEMA)
    batch_folder = _folder_name(2)
    batch_no = F.when(
        batch_folder.startswith(f"{BATCH}="), F.substring_index(batch_folder, "=", -1)
    )
    lines = _filter_files_by_key(
        _reader(spark).text(patterns, lineSep="\n"), stage_key
    ).select(
        _stage_key_from_path().alias("key"),
        "value",
        unescape(F.col("_metadata.file_name")).alias("file_name"),
        F.coalesce(batch_no.try_cast("bigint"), _modification_time_ms()).alias(
            "batch_no"
        ),
        F.struct(
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("line_no"),
    )
    lines = lines.withColumns(decode_staged_line(F.col("key"), F.col("value"))).drop(
        "key", "value"
    )
    return lines if stage_key is None else lines.filter(F.col("stage_key") == stage_key)


def _filter_files_by_key(files: DataFrame, stage_key: str | None) -> DataFrame:
    """Filter by key partition. Spark evaluates this per file and prunes non-matching files."""
    files = files.filter(_folder_name(1).startswith(FOLDER_PREFIX))
    if stage_key is None:
        return files
    key = _stage_key_from_path()
    return files.filter((unescape(key) == stage_key) | key.startswith(HASHED_PREFIX))


def _folder_name(levels_up: int) -> Column:
    return F.substring_index(
        F.substring_index("_metadata.file_path", "/", -levels_up - 1), "/", 1
    )


def _stage_key_from_path() -> Column:
    """Extract the key partition value from the file URI, decoding only the URI's own escapes."""
    return F.substr(unescape(_folder_name(1)), F.lit(len(FOLDER_PREFIX) + 1))


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*{FILE_SUFFIX}"
    )


def _modification_time_ms() -> Column:
    return F.unix_millis("_metadata.file_modification_time")


def _key_folder_globs(area: Location) -> tuple[Location, Location]:
    return area / f"{FOLDER_PREFIX}*", area / f"{BATCH}=*" / f"{FOLDER_PREFIX}*"


def _matching_glob_patterns(area: Location) -> list[str]:
    if (area / _SINK_MANIFEST).exists():
        return [area.path]
    return [
        pattern.path
        for pattern in _key_folder_globs(area)
        if next(pattern.matches(), None)
    ]
