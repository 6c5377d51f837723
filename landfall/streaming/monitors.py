"""Streaming aggregations that monitor the CDC feed.

No watermark is set, because late messages must still be counted. State remains small because it
grows with the time range covered rather than the number of messages.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.times import hour_start, seconds_between, to_millis
from landfall.location import Location
from landfall.operators.envelopes import decode, row_count
from landfall.operators.merge import last_per_key
from landfall.operators.offsets import PARTITION
from landfall.sinks.folded import MergeOnReadTable
from landfall.streaming.runner import HOURLY_TRIGGER, Pace, run_foreach_batch

_HOURLY_GROUP_COLUMNS = ("hour_start", "stage_key")
_SLOT_KEY_COLUMNS = (*PARTITION, "slot")


class HourlyVolumeMonitor:
    """Counts messages, change rows and bytes per clock hour and staging key."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.counts = MergeOnReadTable(
            folder / "counts", _HOURLY_GROUP_COLUMNS, self._newest_counts
        )

    def run(self, messages: DataFrame, trigger: Pace = HOURLY_TRIGGER) -> None:
        """Upsert the counts updated by each micro-batch."""
        counts = (
            decode(messages)
            .groupBy(
                hour_start(F.col("msg_time")).alias("hour_start"),
                F.coalesce("stage_key", F.lit("malformed")).alias("stage_key"),
            )
            .agg(
                F.count("*").alias("message_count"),
                F.sum(row_count()).alias("row_count"),
                F.sum(F.coalesce(F.length("msg_value"), F.lit(0))).alias("byte_count"),
            )
        )
        run_foreach_batch(
            counts, self.folder, self.counts.merge, trigger, mode="update"
        )

    def read(self) -> DataFrame:
        return self.counts.read()

    @staticmethod
    def _newest_counts(counts: DataFrame) -> DataFrame:
        return last_per_key(counts, _HOURLY_GROUP_COLUMNS, ["message_count"])


class PartitionGapMonitor:
    """Detects gaps longer than ``limit`` between messages in a topic partition.

    Messages are grouped into time slots no longer than the limit. A gap cannot fit within a slot,
    so only each slot's first and last timestamps are stored. A batch writes only the slots it updates.
    """

    def __init__(self, folder: Location, limit: timedelta = timedelta(hours=1)):
        if limit < timedelta(milliseconds=1):
            raise ValueError("the limit must be at least a millisecond")
        self.folder = folder
        self.limit = limit
        self.slots = MergeOnReadTable(folder / "slots", _SLOT_KEY_COLUMNS, self._widest)

    def run(self, messages: DataFrame, trigger: Pace = HOURLY_TRIGGER) -> None:
        """Upsert the time slots updated by each micro-batch."""
        msg_time = F.col("msg_time")
        slot = F.floor(to_millis(msg_time) / (self.limit // timedelta(milliseconds=1)))
        slots = self._widest(
            messages.withColumns(
                {"slot": slot, "first_time": msg_time, "last_time": msg_time}
            )
        )
        run_foreach_batch(slots, self.folder, self.slots.merge, trigger, mode="update")

    def read(self) -> DataFrame:
        window_spec = Window.partitionBy(*PARTITION).orderBy("slot")
        gap_start = F.col("silent_from")
        gap_end = F.col("silent_until")
        return (
            self.slots.read()
            .select(
                *PARTITION,
                F.lag("last_time").over(window_spec).alias("silent_from"),
                F.col("first_time").alias("silent_until"),
            )
            .filter(gap_end - gap_start > F.lit(self.limit))
            .withColumn(
                "silent_seconds",
                F.floor(seconds_between(gap_start, gap_end)).cast("bigint"),
            )
        )

    @staticmethod
    def _widest(slots: DataFrame) -> DataFrame:
        return slots.groupBy(*_SLOT_KEY_COLUMNS).agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
