"""Run streaming queries with a trigger policy and shut them down cleanly."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from landfall.location import Location
from landfall.runtime import cached, temporary_tables
from landfall.sinks.ledger import OffsetLedger
from landfall.sinks.tables import bind_batch_numbering

BatchHandler = Callable[[DataFrame, int], None]

CHECKPOINT = "checkpoint"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Sets a query's trigger interval and whether it stops when a trigger finds no new data.

    Without an ``interval``, micro-batches run back to back. A job may scan a batch more than once.
    This is cheap for file sources; for Kafka, set ``cache_batches`` to avoid refetching the data.
    """

    interval: str | None = "1 hour"
    stop_when_idle: bool = True
    cache_batches: bool = False


HOURLY_TRIGGER = Pace()
DRAIN_TRIGGER = Pace(interval=None)


def run(writer: DataStreamWriter, checkpoint: Location, trigger: Pace) -> None:
    """Run a query from its checkpoint until it fails or, if configured, is idle. Always stop it."""
    writer = writer.option("checkpointLocation", checkpoint.path)
    if trigger.stop_when_idle and trigger.interval is None:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(processingTime=trigger.interval or "0 seconds").start()
    try:
        if trigger.stop_when_idle and trigger.interval is not None:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of the on-heap state store for queries started in this context.

    State store settings already configured on the session are preserved.
    """
    unset_keys = [key for key in _ROCKSDB_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_foreach_batch(
    stream_df: DataFrame,
    folder: Location,
    handler: BatchHandler,
    trigger: Pace,
    mode: str = "append",
) -> None:
    """Pass each micro-batch and its ID to ``handler``, which writes under ``folder``.

    After a failure, Spark retries the last batch with the same ID.
    """
    _require_checkpoint(folder, folder / CHECKPOINT)
    run(
        _foreach_batch_writer(stream_df, handler, trigger).outputMode(mode),
        folder / CHECKPOINT,
        trigger,
    )


def run_file_sink(
    writer: DataStreamWriter, folder: Location, checkpoint: Location, trigger: Pace
) -> None:
    """Append the stream's rows to ``folder`` using a Spark file sink."""
    _require_checkpoint(folder, checkpoint)
    run(writer.option("path", folder.path), checkpoint, trigger)


def run_with_ledger(
    messages: DataFrame,
    checkpoint: Location,
    ledger: OffsetLedger,
    trigger: Pace,
    handler: BatchHandler | None = None,
    outputs: Sequence[Location] = (),
) -> None:
    """Pass each micro-batch to ``handler``, if provided, then record it in the ledger.

    The handler receives the batch's pending ledger entry ID as its batch ID, stable across retries.
    With a new checkpoint, the stream skips offsets already in the ledger and the ID sequence
    continues. ``outputs`` are the folders that ``handler`` writes to using these IDs.
    """

    def process_and_record(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads((checkpoint / "metadata").read_text())["id"]
        batch_name = f"{query_id}/{batch_id}"
        if handler is not None and not ledger.has_recorded(batch_name):
            handler(batch_df, ledger.begin(batch_name))
        ledger.record(batch_df, batch_name)

    bind_batch_numbering(outputs, ledger.folder)
    ledger.start()
    start_entry_id = int(
        (checkpoint / "start-entry").write_once(str(ledger.next_number() - 1))
    )
    run(
        _foreach_batch_writer(
            ledger.unread(messages, start_entry_id), process_and_record, trigger
        ),
        checkpoint,
        trigger,
    )
    if trigger.stop_when_idle:
        ledger.record_idle()


def _require_checkpoint(output: Location, checkpoint: Location) -> None:
    """Raise if existing output has no checkpoint: batch IDs would restart at 0 and look like retries."""
    if output.children() and not checkpoint.children():
        raise RuntimeError(
            f"{output.path} holds output but has no checkpoint; use a new folder"
        )


def _foreach_batch_writer(
    stream_df: DataFrame, handler: BatchHandler, trigger: Pace
) -> DataStreamWriter:
    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        cache_context = cached(batch_df) if trigger.cache_batches else nullcontext()
        with temporary_tables(batch_df.sparkSession), cache_context:
            handler(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_with_cleanup)
