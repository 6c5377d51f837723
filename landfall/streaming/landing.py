"""The main ingestion job: load a message stream into warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.batch.landing import Landing
from landfall.functions.routing import TABLE_PREFIX
from landfall.location import Location
from landfall.operators.envelopes import change_rows
from landfall.operators.merge import KEY, VERSION
from landfall.operators.offsets import filter_before_position, filter_from_position
from landfall.operators.rejects import UNREADABLE, explode_elements, to_staging_lines
from landfall.operators.table_audit import compare_checksums
from landfall.sinks.catalog import Publisher
from landfall.sinks.ledger import OffsetLedger
from landfall.streaming.runner import CHECKPOINT, HOURLY_TRIGGER, Pace, run_with_ledger


@dataclass(frozen=True)
class StreamLanding:
    """Ingests each micro-batch of a message stream and records its offsets in a ledger."""

    landing: Landing
    ledger: OffsetLedger
    checkpoint: Location

    @classmethod
    def below(
        cls,
        folder: Location,
        prefix: str = TABLE_PREFIX,
        publish: Publisher | None = None,
    ) -> "StreamLanding":
        """Create a job rooted at ``folder``. ``publish`` publishes its tables to the catalog."""
        landing = Landing.below(folder, prefix, publish)
        return cls(landing, OffsetLedger(folder / "ledger"), folder / CHECKPOINT)

    def run(self, messages: DataFrame, trigger: Pace = HOURLY_TRIGGER) -> None:
        """Ingest a message stream, resuming from the checkpoint if one exists."""
        outputs = self.landing.outputs
        run_with_ledger(
            messages, self.checkpoint, self.ledger, trigger, self.land_batch, outputs
        )

    def land_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Ingest one batch idempotently. A retry completes partial writes without duplicates."""
        self.landing.land(
            to_staging_lines(explode_elements(messages)),
            F.col("defect").isNull(),
            batch_id,
        )

    def read_rows(self) -> DataFrame:
        """Return the destination, id and updatetime of every ingested change row."""
        return self.landing.read().filter(F.col("stage_key") != UNREADABLE)

    def verify(self, archive_df: DataFrame) -> DataFrame:
        """Check per staging key that rows in the ledger's offset range were ingested exactly once.

        Rows are reconciled by id and updatetime against the messages in ``archive_df``.
        """
        since_start_df = filter_from_position(archive_df, self.ledger.first_position())
        expected_df = change_rows(
            filter_before_position(since_start_df, self.ledger.position())
        )
        return compare_checksums(
            expected_df.select("stage_key", KEY, VERSION),
            self.read_rows(),
            by="stage_key",
        )
