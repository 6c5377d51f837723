"""Migrate from stopped legacy ingestion jobs without their checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from landfall.batch.journal import Journal
from landfall.batch.staged_area import NameParser, ingest_staged_lines
from landfall.functions.folder_names import unescape
from landfall.sinks.catalog import register_ledger
from landfall.sinks.ledger import LEDGER_COLUMNS
from landfall.sinks.tables import VersionedTable, bind_batch_numbering
from landfall.streaming.landing import StreamLanding
from landfall.streaming.runner import HOURLY_TRIGGER, Pace


@dataclass(frozen=True)
class LegacyJobMigration:
    """Ingests the legacy jobs' remaining staged files, then resumes from their ledger offsets.

    The staged files are ingested as batch 0, an ID the ledger never assigns to a streaming batch.
    Legacy and new ledger entries are registered together in the catalog as ``ledger_name``.
    """

    job: StreamLanding
    leftovers: Journal
    ledger_name: str
    read_name: NameParser = unescape

    def run(
        self,
        former_ledger: DataFrame,
        source_factory: Callable[[str], DataFrame],
        trigger: Pace = HOURLY_TRIGGER,
    ) -> None:
        """Ingest from ``source_factory(start_position)``. Later runs resume from the checkpoint."""
        job = self.job
        legacy_table = VersionedTable(self.leftovers.folder / "former_ledger")
        bind_batch_numbering(job.landing.outputs, job.ledger.folder)
        if self.leftovers.current_pass() == 1:
            job.ledger.start_after(
                legacy_table.write(former_ledger.select(*LEDGER_COLUMNS), version=0)
            )
            ingest_staged_lines(self.leftovers.claim(1), job.landing, 0, self.read_name)
            self.leftovers.finish(1)
        register_ledger(job.ledger, legacy_table, self.ledger_name)
        job.run(source_factory(job.ledger.position()), trigger)
        register_ledger(job.ledger, legacy_table, self.ledger_name)
