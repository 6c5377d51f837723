"""Deduplicate resent and redelivered messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.location import Location
from landfall.operators.envelopes import (
    extract_json_rows,
    with_digest,
    with_key_and_version,
)
from landfall.operators.merge import KEY, VERSION
from landfall.runtime import materialize
from landfall.sinks.folded import MergeOnReadTable, Upkeep
from landfall.sinks.tables import BatchTable
from landfall.streaming.runner import HOURLY_TRIGGER, Pace, run_foreach_batch

_DEDUP_KEY_COLUMNS = ["digest", "topic", "slot"]
_SLOT_MS = 60_000
_UNDATED_SLOTS = 1024


class DeduplicatedChangeTable:
    """A table of change rows deduplicated by message, regardless of how late duplicates arrive.

    Duplicates within a batch are combined map-side, before the shuffle. Digests of earlier messages
    are bucketed by the minute they were sent. A duplicate has the same minute as its original, so
    each batch looks up only the minutes it contains instead of scanning the full history.
    """

    def __init__(self, folder: Location, compaction: Upkeep = Upkeep()):
        self.folder = folder
        self.rows = BatchTable(folder / "rows")
        self.seen = MergeOnReadTable(
            folder / "seen",
            _DEDUP_KEY_COLUMNS,
            DataFrame.distinct,
            compaction,
            F.col("slot"),
        )

    def run(self, messages: DataFrame, trigger: Pace = HOURLY_TRIGGER) -> None:
        """Append the rows of messages not seen in any earlier batch or run."""
        run_foreach_batch(
            messages.select("topic", "msg_value"), self.folder, self.add_batch, trigger
        )

    def add_batch(self, messages: DataFrame, batch_id: int) -> None:
        deduplicated_df = with_digest(
            messages.select("topic", "msg_value")
        ).dropDuplicates(["digest", "topic"])
        fallback_slot = -1 - F.pmod(F.xxhash64("digest"), _UNDATED_SLOTS)
        slot = F.coalesce(F.floor(F.col("sent_ms") / _SLOT_MS), fallback_slot)
        changes = with_key_and_version(extract_json_rows(deduplicated_df)).withColumn(
            "slot", slot
        )
        changes = changes.select(
            *_DEDUP_KEY_COLUMNS,
            "stage_key",
            "sent_ms",
            "row_pos",
            KEY,
            VERSION,
            "row_json",
        )
        if batch_id > 0:
            changes = materialize(changes)
            changes = changes.join(
                self.seen.read_near(changes, batch_id - 1),
                _DEDUP_KEY_COLUMNS,
                "left_anti",
            )
        self.rows.append(changes, batch_id)
        self.seen.merge(
            self.rows.read([batch_id]).select(*_DEDUP_KEY_COLUMNS).distinct(), batch_id
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.rows.read().drop("digest", "slot")
