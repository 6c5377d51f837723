"""Shared helpers for corpus operators: document keys, Arrow batch mapping and materialization.

Operators read the columns ``doc_id`` and ``text`` by name and ignore all others, so extra columns
may have any names. Ids may be null or duplicated: a *document* is a distinct (id, text) pair.
"""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.arrays import split_by_budget
from landfall.runtime import (
    materialize,
    resolve_output_folder,
    release_driver_memory,
    get_shared_folder,
    temporary_tables,
)

DOCUMENT_KEY_COLUMNS = ["doc_order", "text_hash"]

_NULL_ID_SORT_VALUE = 2**63 - 1
_ARCHIVE_PREFIX = "landfall-code-"
_STEP_SETTINGS = {
    # Shuffle files are never reused after a step is materialized, so clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def id_and_text() -> list[Column]:
    """Return ``doc_id`` and ``text`` cast to the operators' output types."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    ]


def document_key() -> list[Column]:
    """Return the non-null ``DOCUMENT_KEY_COLUMNS``, which sort by id with null ids last."""
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    return [
        F.coalesce(doc_id, F.lit(_NULL_ID_SORT_VALUE)).alias("doc_order"),
        F.xxhash64(text, doc_id.isNull()).alias("text_hash"),
    ]


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct next to its key, avoiding clashes with helper columns."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def deduplicate_documents(wrapped_docs: DataFrame) -> DataFrame:
    """Deterministically deduplicate the output of :func:`wrap_rows` by id and text."""
    metadata_json = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(F.xxhash64(metadata_json))
    )
    return (
        wrapped_docs.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .drop("repeat")
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the third held out from training. False for null ids."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % 3).eqNullSafe(1)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` reads it for each element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a new table, by default in the shared folder, and read it back."""
    spark = rows.sparkSession
    with settings(spark, _STEP_SETTINGS):
        if path is None:
            table = materialize(rows)
        else:
            rows.write.parquet(path)
            table = spark.read.schema(rows.schema).parquet(path)
    release_driver_memory(spark)
    return table


def stored_compactly(rows: DataFrame) -> DataFrame:
    """Materialize a table much smaller than the corpus as one file per core, not per partition."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(rows.repartition(n_cores) if n_partitions > n_cores else rows)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and clean up its intermediate tables."""
    with temporary_tables(spark):
        return stored(build(), resolve_output_folder(spark).path)


def map_arrow_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = 1 << 20,
    max_rows: int = 256,
) -> DataFrame:
    """Apply ``func`` to size-limited Arrow slices. A row over ``max_bytes`` gets its own slice."""
    ship_library(rows.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = np.maximum(_count_text_bytes(batch), max_bytes // max_rows)
            for start, end in split_by_budget(row_sizes, max_bytes):
                yield func(batch.slice(start, end - start))

    return rows.mapInArrow(process_batches, schema)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    if any(_ARCHIVE_PREFIX in path for path in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    archive_path = get_shared_folder(spark) / f"{_ARCHIVE_PREFIX}{uuid.uuid4().hex}.zip"
    archive_path.write_bytes(buffer.getvalue())
    sc.addPyFile(archive_path.qualified_path)


def _count_text_bytes(batch: pa.RecordBatch) -> np.ndarray:
    row_sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return row_sizes
