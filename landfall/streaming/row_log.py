"""A single staging table for all sources' change rows, with their topic, partition and offset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.location import Location
from landfall.operators.envelopes import (
    CHANGE_ID_COLUMNS,
    extract_json_rows,
    with_key_and_version,
)
from landfall.operators.merge import KEY
from landfall.operators.offsets import PARTITION
from landfall.sinks.ledger import OffsetLedger
from landfall.sinks.tables import BATCH, BatchTable
from landfall.streaming.runner import (
    CHECKPOINT,
    DRAIN_TRIGGER,
    HOURLY_TRIGGER,
    Pace,
    run_with_ledger,
)


class ChangeRowLog:
    """Stages every change row exactly once, and records each batch in a ledger."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.rows = BatchTable(folder / "rows")
        self.ledger = OffsetLedger(folder / "ledger")

    def run(self, messages: DataFrame, trigger: Pace = HOURLY_TRIGGER) -> None:
        """Stage a message stream, resuming from the checkpoint if one exists."""
        checkpoint = self.folder / CHECKPOINT
        run_with_ledger(
            messages, checkpoint, self.ledger, trigger, self.stage_batch, [self.folder]
        )

    def drain(self, messages: DataFrame) -> DataFrame:
        """Stage all messages since the last run, then stop and return this run's :meth:`tally`."""
        self.ledger.start()
        first_batch_id = self.ledger.next_number()
        self.run(messages, DRAIN_TRIGGER)
        return self.tally(first_batch_id)

    def resume(
        self,
        messages: DataFrame,
        former_ledger: DataFrame,
        trigger: Pace = HOURLY_TRIGGER,
    ) -> None:
        """Resume from the current ledger offsets of legacy jobs whose checkpoints are lost."""
        self.ledger.start_after(former_ledger)
        self.run(messages, trigger)

    def stage_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Stage one batch idempotently."""
        changes = with_key_and_version(extract_json_rows(messages))
        self.rows.append(
            changes.select(*CHANGE_ID_COLUMNS, "stage_key", KEY, "row_json"), batch_id
        )

    def tally(self, first_batch_id: int = 0) -> DataFrame:
        """Count messages read and rows staged per partition, from ``first_batch_id`` onward."""
        message_counts = self.ledger.read_counts().withColumnRenamed("entry_id", BATCH)
        counts = message_counts.withColumn("row_count", F.lit(0))
        if self.rows.numbers():
            staged_df = self.rows.read(with_batch=True).select(*PARTITION, BATCH)
            counts = counts.unionByName(
                staged_df.withColumn("row_count", F.lit(1)), allowMissingColumns=True
            )
        return (
            counts.filter(
                F.col(BATCH).between(first_batch_id, self.ledger.next_number() - 1)
            )
            .groupBy(*PARTITION)
            .agg(*(F.sum(name).alias(name) for name in ("message_count", "row_count")))
        )
