"""Recover from a failure by resuming without a checkpoint or replaying a batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.batch.staged_tables import land_batch
from landfall.operators import staged
from landfall.operators.envelopes import CHANGE_ID_COLUMNS
from landfall.operators.merge import KEY
from landfall.runtime import materialize, resolve_output_folder
from landfall.sinks.tables import BATCH, BatchTable
from landfall.sources.data_folder import (
    LEDGER,
    STAGED_LINES,
    read_table,
    stream_messages,
)
from landfall.streaming.row_log import ChangeRowLog
from landfall.streaming.runner import DRAIN_TRIGGER


def resume_from_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume after a lost checkpoint, staging only messages at or after the ledger's offsets.

    If several jobs track a partition, the minimum offset is used; untracked partitions are read
    from the beginning. The end offsets are recorded in a new ledger.
    """
    row_log = ChangeRowLog(resolve_output_folder(spark, out_dir))
    row_log.resume(
        stream_messages(spark, data_dir),
        read_table(spark, data_dir, LEDGER),
        DRAIN_TRIGGER,
    )
    return row_log.rows.read().select(*CHANGE_ID_COLUMNS, "stage_key", KEY)


def replay_staged_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the staged batches in order, replay the last one, and return row and id counts."""
    out = resolve_output_folder(spark, out_dir)
    table = BatchTable(out / "landed")
    error_table = BatchTable(out / "broken_lines")
    archived = read_table(spark, data_dir, STAGED_LINES)
    lines = materialize(staged.waiting_lines(archived), partition_by=["batch_no"])
    # If the archive is empty, load one empty batch so that the table is still created.
    batches = staged.list_batch_numbers(archived) or [0]
    for batch in [*batches, batches[-1]]:
        land_batch(lines, batch, table, error_table)
    return (
        table.read(with_batch=True)
        .groupBy(F.col(BATCH).alias("batch_no"), "stage_key")
        .agg(F.count("*").alias("row_count"), F.count_distinct(KEY).alias("id_count"))
    )
