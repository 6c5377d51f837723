"""Maintain an offset ledger, and audit a data folder's ledger against its messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.positions import CURRENT
from landfall.operators import offsets
from landfall.operators.envelopes import MESSAGE_ID_COLUMNS, decode
from landfall.runtime import resolve_output_folder
from landfall.sinks.ledger import OffsetLedger
from landfall.sources.data_folder import (
    LEDGER,
    MESSAGES,
    read_messages,
    read_table,
    table_location,
)
from landfall.sources.messages import ARCHIVE_FILE, read_archive_stream
from landfall.streaming.runner import CHECKPOINT, DRAIN_TRIGGER, Pace, run_with_ledger


def record_offset_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Drain the stream, record offsets in a new ledger, and return its current entry by partition."""
    out = resolve_output_folder(spark, out_dir)
    ledger = OffsetLedger(out / "ledger")
    messages = read_archive_stream(table_location(spark, data_dir, MESSAGES))
    run_with_ledger(
        messages.select(*MESSAGE_ID_COLUMNS, ARCHIVE_FILE),
        out / CHECKPOINT,
        ledger,
        trigger,
    )
    current = ledger.read().filter(F.col("status") == CURRENT)
    return offsets.explode_positions(
        current, ["status"], start_next="start_offset", end_next="end_offset"
    ).select(*offsets.PARTITION, "start_next", "end_next", "status")


def read_current_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets from which each job should resume."""
    return offsets.current_entries(read_table(spark, data_dir, LEDGER))


def audit_ledger_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsets that were skipped or processed twice between consecutive ledger entries.

    Returns one ``gap`` or ``overlap`` per entry and partition, with the number of offsets affected.
    """
    return offsets.find_discontinuities(read_table(spark, data_dir, LEDGER))


def count_messages_per_ledger_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected message and change row counts for each recorded batch."""
    envelopes = decode(read_messages(spark, data_dir))
    return offsets.count_records_per_entry(
        read_table(spark, data_dir, LEDGER), envelopes
    )


def measure_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure consumer lag per topic partition for the jobs in the ledger.

    ``pending_count`` counts the distinct offsets at or after ``next_offset``, and
    ``oldest_pending`` is their earliest timestamp.
    """
    messages = read_table(spark, data_dir, MESSAGES)
    return offsets.measure_lag(read_table(spark, data_dir, LEDGER), messages)


def measure_table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit time up to which each table is complete and safe to report on."""
    envelopes = decode(read_messages(spark, data_dir))
    return offsets.measure_freshness(read_table(spark, data_dir, LEDGER), envelopes)


def find_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that are missing from the archive."""
    return offsets.find_gaps(read_table(spark, data_dir, MESSAGES))
