"""Test the main streaming ingestion job across multiple batches, restarts and failures."""

import json
import os
import threading
from collections import Counter
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from landfall.sinks.ledger import OffsetLedger
from landfall.sinks.tables import BatchTable
from landfall.sources.messages import ARCHIVE_FILE, read_archive_stream, read_archive
from landfall.sources.staging_area import read_staging_area
from landfall.streaming.landing import StreamLanding
from landfall.streaming.row_log import ChangeRowLog
from landfall.streaming.runner import DRAIN_TRIGGER, Pace
from landfall.streaming.staging import stage_stream
from tests.support import (
    write_stream_input,
    make_envelope,
    fail_once,
    records,
    count_rows_by_value,
)

# Synthetic test data, including the malformed value.
FIRST_BATCH = records(
    make_envelope(
        "orders", "INSERT", {"id": "1", "amount": "5"}, {"id": "2", "amount": "6"}
    ),
    make_envelope("orders", "UPDATE", {"id": "1", "amount": "7"}),
    b"\xff not JSON",
)
SECOND_BATCH = records(
    make_envelope("orders", "INSERT", {"channel": "app", "id": "3"}),
    make_envelope("zone/rates", "INSERT", {"id": "1"}),
    make_envelope("orders", "DELETE", {"id": "2"}),
    first=3,
)
EXPECTED_LANDED_ROWS = Counter(
    [
        ("ods_shop.orders", "1"),
        ("ods_shop.orders", "2"),
        ("ods_shop.orders", "3"),
        ("ods_shop.zone/rates", "1"),
        ("error", "1"),
        ("error", "2"),
    ]
)


@pytest.fixture
def job(folder) -> StreamLanding:
    return StreamLanding.below(folder / "out")


@pytest.fixture
def stream(folder, tmp_path):
    write_stream_input(tmp_path / "inbox", FIRST_BATCH)
    return read_archive_stream(folder / "inbox", files_per_batch=1)


def landed(job: StreamLanding) -> Counter:
    return count_rows_by_value(job.read_rows(), "destination", "id")


def test_runs_load_incrementally_and_evolve_schema(spark, job, stream, tmp_path):
    job.run(stream, DRAIN_TRIGGER)
    write_stream_input(tmp_path / "inbox", SECOND_BATCH)
    job.run(stream, DRAIN_TRIGGER)
    job.run(stream, DRAIN_TRIGGER)

    assert landed(job) == EXPECTED_LANDED_ROWS
    orders_df = job.landing.warehouse.table("ods_shop.orders").read()
    assert count_rows_by_value(orders_df, "id", "amount", "channel") == Counter(
        [("1", "5", None), ("2", "6", None), ("3", None, "app")]
    )
    assert job.landing.staging.children() == []
    assert spark.streams.active == []

    entries = job.ledger.read().sort("entry_id").collect()
    assert [entry.status for entry in entries] == [1, 1, 1, 1, 1, 9]
    assert [entry.start_offset for entry in entries[1:]] == [
        entry.end_offset for entry in entries[:-1]
    ]
    assert entries[-1].start_offset == entries[-1].end_offset == '{"feed":{"0":6}}'


def test_loads_new_file_with_old_modification_time(job, stream, tmp_path):
    job.run(stream, DRAIN_TRIGGER)
    os.utime(write_stream_input(tmp_path / "inbox", SECOND_BATCH), (1, 1))
    job.run(stream, DRAIN_TRIGGER)

    assert landed(job) == EXPECTED_LANDED_ROWS


def test_malformed_message_is_quarantined_with_raw_bytes(job, stream):
    job.run(stream, DRAIN_TRIGGER)

    [error_row] = job.landing.errors.read().filter("stage_key = 'unreadable'").collect()
    assert json.loads(error_row.line_text) == {
        "topic": "feed",
        "msg_partition": 0,
        "msg_offset": 2,
        "defect": "malformed",
        "content": "/yBub3QgSlNPTg==",
    }


def test_stages_and_loads_tables_with_path_unsafe_names(job, folder, tmp_path):
    table_names = [
        "x" * 300,
        "/" * 90,
        "a\0b",
        "订" * 64,
        "📦" * 30,
        "x" * 220,
        "a %2F+*:",
    ]
    changes = [
        (name, change_type)
        for name in table_names
        for change_type in ("INSERT", "DELETE")
    ]
    write_stream_input(
        tmp_path / "inbox",
        records(*(make_envelope(*change, {"id": "1"}) for change in changes)),
    )
    job.run(read_archive_stream(folder / "inbox"), DRAIN_TRIGGER)
    stage_stream(
        read_archive_stream(folder / "inbox"),
        folder / "area",
        folder / "staged",
        DRAIN_TRIGGER,
    )

    assert count_rows_by_value(
        job.read_rows(), "destination", "stage_key", "id"
    ) == Counter(
        (
            f"ods_shop.{name}" if change_type == "INSERT" else "error",
            f"shop-{name}-{change_type}",
            "1",
        )
        for name, change_type in changes
    )
    assert count_rows_by_value(
        read_staging_area(folder / "area"), "stage_key", "line_text"
    ) == Counter(
        (f"shop-{name}-{change_type}", '{"id":"1"}') for name, change_type in changes
    )
    assert count_rows_by_value(
        job.verify(read_archive(folder / "inbox")), "is_intact"
    ) == {(True,): 14}


@pytest.mark.parametrize(
    "owner, method, when",
    [
        (BatchTable, "adopt", "before"),
        (OffsetLedger, "record", "before"),
        (OffsetLedger, "record", "after"),
    ],
)
def test_retry_after_failure_at_any_step_loads_rows_exactly_once(
    job, stream, tmp_path, owner, method, when
):
    job.run(stream, DRAIN_TRIGGER)
    write_stream_input(tmp_path / "inbox", SECOND_BATCH)
    with fail_once(owner, method, when), pytest.raises(StreamingQueryException):
        job.run(stream, DRAIN_TRIGGER)
    job.run(stream, DRAIN_TRIGGER)

    assert landed(job) == EXPECTED_LANDED_ROWS
    assert job.ledger.read().filter("start_offset != end_offset").count() == 2


@pytest.mark.parametrize("is_recorded", [False, True])
def test_stopping_stream_mid_batch_creates_no_duplicates(
    spark, job, stream, is_recorded
):
    original_record = OffsetLedger.record
    run_finished = threading.Event()

    def stop_mid_batch(*args) -> None:
        if is_recorded:
            original_record(*args)
        threading.Thread(target=spark.streams.active[0].stop).start()
        run_finished.wait(2)

    with mock.patch.object(OffsetLedger, "record", stop_mid_batch):
        job.run(stream, DRAIN_TRIGGER)
    run_finished.set()
    job.run(stream, DRAIN_TRIGGER)

    assert list(landed(job).values()) == [1, 1, 1]
    assert job.ledger.position() == '{"feed":{"0":3}}'


@pytest.mark.parametrize(
    "first, second, is_broker",
    [(SECOND_BATCH, FIRST_BATCH, False), (FIRST_BATCH, SECOND_BATCH, True)],
)
def test_resumes_from_ledger_after_checkpoint_loss(
    job, folder, tmp_path, first, second, is_broker
):
    write_stream_input(tmp_path / "inbox", first)
    stream = read_archive_stream(folder / "inbox")
    stream = stream.drop(ARCHIVE_FILE) if is_broker else stream
    job.run(stream, DRAIN_TRIGGER)
    write_stream_input(tmp_path / "inbox", second)
    replace(job, checkpoint=folder / "new checkpoint").run(stream, DRAIN_TRIGGER)

    assert landed(job) == EXPECTED_LANDED_ROWS


def test_restart_fails_if_checkpoint_is_lost_mid_batch(job, stream, folder):
    with fail_once(OffsetLedger, "record", "before"), pytest.raises(
        StreamingQueryException
    ):
        job.run(stream, DRAIN_TRIGGER)

    with pytest.raises(StreamingQueryException, match="begun under another checkpoint"):
        replace(job, checkpoint=folder / "new").run(stream, DRAIN_TRIGGER)


def test_rejects_second_job_writing_to_same_output(job, stream, folder):
    job.run(stream, DRAIN_TRIGGER)
    other_job = StreamLanding(
        job.landing, OffsetLedger(folder / "ledger"), folder / "checkpoint"
    )

    with pytest.raises(RuntimeError, match="not numbered by"):
        other_job.run(stream, DRAIN_TRIGGER)


def test_processing_time_stream_stops_after_idle_interval(spark, job, stream, tmp_path):
    write_stream_input(tmp_path / "inbox", SECOND_BATCH)
    job.run(stream, Pace(interval="100 milliseconds", cache_batches=True))

    assert landed(job) == EXPECTED_LANDED_ROWS
    assert spark.streams.active == []


def test_verify_ignores_pending_messages_and_detects_mismatches(
    job, stream, folder, tmp_path
):
    job.run(stream, DRAIN_TRIGGER)
    write_stream_input(tmp_path / "inbox", SECOND_BATCH)
    assert count_rows_by_value(job.verify(read_archive(folder / "inbox"))) == Counter(
        [("shop-orders-INSERT", 2, 2, True), ("shop-orders-UPDATE", 1, 1, True)]
    )

    write_stream_input(
        tmp_path / "other",
        records(make_envelope("orders", "INSERT", {"id": "1"}, {"id": "9"})),
    )
    assert count_rows_by_value(job.verify(read_archive(folder / "other"))) == Counter(
        [("shop-orders-INSERT", 2, 2, False), ("shop-orders-UPDATE", 0, 1, False)]
    )


def test_each_drain_counts_only_newly_read_rows(stream, folder, tmp_path):
    row_log = ChangeRowLog(folder / "log")
    assert count_rows_by_value(row_log.drain(stream)) == {("feed", 0, 3, 3): 1}
    write_stream_input(tmp_path / "inbox", SECOND_BATCH[:2])

    assert count_rows_by_value(row_log.drain(stream)) == {("feed", 0, 2, 2): 1}
    assert count_rows_by_value(row_log.drain(stream)) == {}
    assert count_rows_by_value(row_log.tally()) == {("feed", 0, 5, 5): 1}
