"""The offset ledger: start offsets, end offsets and message counts for each batch of a job."""

import json
import logging
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.positions import (
    CURRENT,
    EARLIEST,
    HISTORY,
    parse_partition_offsets,
)
from landfall.location import Location
from landfall.operators.offsets import filter_from_position, resume_offsets
from landfall.runtime import collect_metadata, materialize
from landfall.sources.messages import ARCHIVE_FILE

log = logging.getLogger(__name__)

LEDGER_COLUMNS = (
    "entry_id",
    "job_name",
    "start_offset",
    "end_offset",
    "status",
    "logged_at",
)
ENTRY_SCHEMA = (
    "entry_id bigint, job_name string, start_offset string, end_offset string, "
    "logged_at timestamp_ntz, message_counts string, archive_files array<string>"
)

_ENTRY_PREFIX = "entry-"


def advance_position(position: str, offsets: Iterable[tuple[str, int, int]]) -> str:
    """Advance a position to the given (topic, partition, next offset) tuples, never rewinding."""
    topics = _parse_position(position)
    for topic, partition, offset in offsets:
        partitions = topics.setdefault(topic, {})
        partitions[str(partition)] = max(offset, partitions.get(str(partition), offset))
    return _serialize_position(topics)


def _parse_position(position: str) -> dict[str, dict[str, int]]:
    try:
        topics = {} if position == EARLIEST else json.loads(position)
        return {
            topic: {
                str(int(partition)): int(offset)
                for partition, offset in partitions.items()
            }
            for topic, partitions in topics.items()
        }
    except (AttributeError, TypeError, ValueError) as error:
        raise ValueError(f"not a position: {position}") from error


def _serialize_position(topics: dict[str, dict[str, int]]) -> str:
    return (
        json.dumps(topics, sort_keys=True, separators=(",", ":"))
        if topics
        else EARLIEST
    )


class OffsetLedger:
    """An append-only offset log, stored as one small JSON file per entry.

    Each entry starts where the previous one ended. The latest is current and all others are
    history, so publishing an entry atomically supersedes its predecessor and readers always see
    exactly one current entry.
    """

    def __init__(self, folder: Location, job_name: str = "landing"):
        self.folder = folder
        self.job_name = job_name
        self._newest_seen = 0

    def start(self, position: str = EARLIEST) -> None:
        """Write the initial entry if it does not exist."""
        position = _serialize_position(_parse_position(position))
        if not self._entry(0).exists():
            self._write(0, position, position)

    def start_after(self, previous_ledger_df: DataFrame) -> None:
        """Start where another ledger's jobs stopped, using the minimum offset per partition."""
        self.start(
            advance_position(
                EARLIEST,
                collect_metadata(
                    resume_offsets(previous_ledger_df), "topic partitions"
                ),
            )
        )

    def position(self) -> str:
        """Return the position to resume from: the end offsets of the current entry."""
        return self._current()["end_offset"]

    def first_position(self) -> str:
        """Return the ledger's starting position."""
        return self._read_entry(0)["start_offset"]

    def next_number(self) -> int:
        """Return the next entry ID, which is also the next batch number."""
        return self._current()["entry_id"] + 1

    def has_recorded(self, batch_name: str) -> bool:
        """Return whether this is the most recently recorded batch."""
        return self._current().get("batch_name") == batch_name

    def begin(self, batch_name: str) -> int:
        """Reserve the next entry for a batch and return its ID.

        Fails if another batch, whose checkpoint has since been lost, started writing under that ID:
        its rows would be mistaken for this batch's output.
        """
        entry_id = self.next_number()
        reservation = self._reservation(entry_id)
        if reservation.write_once(batch_name) != batch_name:
            raise RuntimeError(
                f"batch {entry_id} was begun under another checkpoint and may be partly written; "
                f"remove its output and {reservation.path} before going on"
            )
        return entry_id

    def record(self, messages: DataFrame, batch_name: str) -> None:
        """Append an entry for a batch of messages. Does nothing for a replayed batch."""
        if self.has_recorded(batch_name):
            return
        archive_file = (
            F.col(ARCHIVE_FILE) if ARCHIVE_FILE in messages.columns else F.lit(None)
        )
        stats_df = messages.groupBy("topic", "msg_partition").agg(
            F.max("msg_offset").alias("last"),
            F.count("*").alias("total"),
            F.collect_set(archive_file.cast("string")).alias("files"),
        )
        partition_stats = collect_metadata(stats_df, "topic partitions")
        end_offsets = [
            (row.topic, row.msg_partition, row.last + 1) for row in partition_stats
        ]
        counts = [(row.topic, row.msg_partition, row.total) for row in partition_stats]
        self._append(
            advance_position(self.position(), end_offsets),
            batch_name=batch_name,
            message_counts=advance_position(EARLIEST, counts),
            archive_files=sorted(
                {name for row in partition_stats for name in row.files}
            ),
        )

    def unread(self, messages: DataFrame, entry_id: int) -> DataFrame:
        """Filter a stream restarted from scratch to exclude messages recorded up to ``entry_id``.

        A broker delivers each partition in order, so messages below the entry's end offsets are
        skipped. Archive files may contain any offsets, so processed files are skipped instead.
        """
        if ARCHIVE_FILE not in messages.columns or entry_id == 0:
            return filter_from_position(
                messages, self._read_entry(entry_id)["end_offset"]
            )
        entries_df = self._entries().filter(F.col("entry_id") <= entry_id)
        has_advanced = F.col("start_offset") != F.col("end_offset")
        if not entries_df.filter(
            has_advanced & F.get("archive_files", 0).isNull()
        ).isEmpty():
            raise RuntimeError(
                f"{self.folder.path} does not tell which archive files were read"
            )
        processed_files_df = materialize(
            entries_df.select(F.explode("archive_files").alias(ARCHIVE_FILE))
        )
        return filter_from_position(messages, self.first_position()).join(
            processed_files_df, ARCHIVE_FILE, "left_anti"
        )

    def record_idle(self) -> None:
        """Append an entry with equal start and end offsets to record that there was no new data.

        A stream stopped mid-batch will replay that batch. An entry ID it has reserved is therefore
        left for the replay, and if the batch is already recorded, its name is carried forward.
        """
        current = self._current()
        if not self._reservation(current["entry_id"] + 1).exists():
            self._append(current["end_offset"], batch_name=current.get("batch_name"))

    def read(self) -> DataFrame:
        """Read all entries with their status: 9 for the current one, 1 for the others."""
        latest_id = self._current()["entry_id"]
        status = F.when(F.col("entry_id") == latest_id, CURRENT).otherwise(HISTORY)
        return (
            self._entries()
            .filter(F.col("entry_id") <= latest_id)
            .withColumn("status", status)
            .select(*LEDGER_COLUMNS)
        )

    def read_counts(self) -> DataFrame:
        """Read the ``message_count`` per ``entry_id``, ``topic`` and ``msg_partition``."""
        # Counts are stored in the same JSON format as a position.
        counts = F.inline(parse_partition_offsets(F.col("message_counts")))
        column_names = ["topic", "msg_partition", "message_count"]
        return self._entries().select("entry_id", counts.alias(*column_names))

    def _entries(self) -> DataFrame:
        return self.folder.spark.read.json(
            self.folder.path, ENTRY_SCHEMA, mode="FAILFAST"
        )

    def _entry(self, entry_id: int) -> Location:
        return self.folder / f"{_ENTRY_PREFIX}{entry_id:012}.json"

    def _reservation(self, entry_id: int) -> Location:
        return self.folder / f"_begun-{entry_id:012}"

    def _read_entry(self, entry_id: int) -> dict:
        return json.loads(self._entry(entry_id).read_text())

    def _current(self) -> dict:
        """Return the latest entry. IDs are contiguous, so exponential search avoids a listing."""
        if not self._entry(0).exists():
            raise FileNotFoundError(f"no ledger has been started in {self.folder.path}")
        step = 1
        while step:
            if self._entry(self._newest_seen + step).exists():
                self._newest_seen, step = self._newest_seen + step, 2 * step
            else:
                step //= 2
        return self._read_entry(self._newest_seen)

    def _append(self, end: str, **details: str | None) -> None:
        current = self._current()
        self._write(current["entry_id"] + 1, current["end_offset"], end, **details)

    def _write(
        self, entry_id: int, start: str, end: str, **details: str | None
    ) -> None:
        entry = {
            "entry_id": entry_id,
            "job_name": self.job_name,
            "start_offset": start,
            "end_offset": end,
            "logged_at": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S"),
            **details,
        }
        self._entry(entry_id).write_once(json.dumps(entry) + "\n")
        log.info("%s entry %d: from %s to %s", self.job_name, entry_id, start, end)
