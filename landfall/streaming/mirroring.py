"""Maintain a CDC replica of every keyed source table."""

from pyspark.sql import DataFrame

from landfall.location import Location
from landfall.operators import mirror
from landfall.operators.envelopes import ROW_KEY
from landfall.runtime import materialize
from landfall.sinks.folded import MergeOnReadTable, Upkeep
from landfall.sinks.tables import VersionedTable
from landfall.streaming.runner import HOURLY_TRIGGER, Pace, run_foreach_batch


class CdcMirror:
    """Applies inserts, updates, deletes and truncates in commit order, however late they arrive.

    A truncate only records its timestamp. Truncated rows are filtered out of reads immediately and
    physically removed when their bucket is rewritten.
    """

    def __init__(self, folder: Location, compaction: Upkeep = Upkeep()):
        self.folder = folder
        self.state = MergeOnReadTable(
            folder / "mirror", ROW_KEY, self._fold, compaction
        )
        self.truncates = VersionedTable(folder / "truncates")

    def run(self, messages: DataFrame, trigger: Pace = HOURLY_TRIGGER) -> None:
        run_foreach_batch(messages, self.folder, self.merge_batch, trigger)

    def merge_batch(self, messages: DataFrame, batch_id: int) -> None:
        changes = materialize(
            mirror.get_latest_changes(mirror.extract_row_events(messages))
        )
        truncates = mirror.extract_truncates(changes)
        if batch_id > 0:
            truncates = truncates.unionByName(self.truncates.read(batch_id - 1))
        truncates = self.truncates.write(
            mirror.get_latest_truncates(truncates), batch_id
        )
        self.state.merge(mirror.filter_after_truncate(changes, truncates), batch_id)

    def read(self) -> DataFrame:
        """Read the current snapshot, excluding deleted and truncated rows."""
        batch_id = self.state.numbers()[-1]
        return mirror.filter_live_rows(
            mirror.filter_after_truncate(
                self.state.read(batch_id), self.truncates.read(batch_id)
            )
        )

    def _fold(self, changes: DataFrame) -> DataFrame:
        return mirror.get_latest_changes(
            mirror.filter_after_truncate(changes, self.truncates.read())
        )
