"""Streaming results are independent of how messages are split across micro-batches and runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from landfall.plans.index import all_jobs
from landfall.sinks.folded import MergeOnReadTable
from landfall.sinks.ledger import OffsetLedger
from landfall.sinks.tables import BatchTable
from landfall.sources.messages import read_archive_stream
from landfall.streaming.monitors import HourlyVolumeMonitor
from landfall.streaming.runner import DRAIN_TRIGGER
from landfall.streaming.staging import stage_stream
from tests.support import (
    assert_matches_sql,
    write_stream_input,
    make_envelope,
    fail_once,
    records,
    count_rows_by_value,
)

# The write method after which to inject a failure, per job. None for Spark's file sinks.
STREAM_JOBS = {
    "land_and_merge_stream": (MergeOnReadTable, "merge"),
    "land_change_stream": (BatchTable, "adopt"),
    "land_change_stream_with_updates": (MergeOnReadTable, "merge"),
    "record_offset_ledger": (OffsetLedger, "record"),
    "resume_from_ledger": (BatchTable, "append"),
    "stage_change_stream": None,
    "stream_drop_resends": (MergeOnReadTable, "merge"),
    "stream_enrich_orders": (BatchTable, "append"),
    "stream_hourly_volume": (MergeOnReadTable, "merge"),
    "stream_match_payments": (MergeOnReadTable, "merge"),
    "stream_mirror_all_tables": (MergeOnReadTable, "merge"),
    "stream_order_totals": (MergeOnReadTable, "merge"),
    "stream_partition_silences": (MergeOnReadTable, "merge"),
}


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_incremental_runs_with_failure_match_single_run(
    spark, data_dirs, as_on_a_cluster, tmp_path, name
):
    job = all_jobs()[name]
    full_dir = Path(data_dirs["awkward"])
    incremental_dir = tmp_path / "data"
    input_dir = incremental_dir / "change_messages.parquet"
    input_dir.mkdir(parents=True)
    for table in full_dir.iterdir():
        if table.name != input_dir.name:
            (incremental_dir / table.name).symlink_to(table)
    messages = pq.read_table(full_dir / input_dir.name).to_pylist()

    def run_job():
        return job(spark, str(incremental_dir), out_dir=str(tmp_path / "out"))

    write_stream_input(input_dir, messages[:500])
    run_job()
    write_stream_input(input_dir, messages[500:880])
    if STREAM_JOBS[name]:
        with fail_once(*STREAM_JOBS[name], "after"), pytest.raises(
            StreamingQueryException
        ):
            run_job()
    else:
        run_job()
    write_stream_input(input_dir, messages[880:])

    assert_matches_sql(run_job(), job, str(full_dir))


def test_stateful_stream_recovers_from_already_merged_batch(folder, tmp_path):
    monitor = HourlyVolumeMonitor(folder / "out")
    write_stream_input(tmp_path / "inbox", records(None))
    with fail_once(MergeOnReadTable, "merge", "after"), pytest.raises(
        StreamingQueryException
    ):
        monitor.run(read_archive_stream(folder / "inbox"), DRAIN_TRIGGER)
    write_stream_input(tmp_path / "inbox", records(None, None, first=1))
    monitor.run(read_archive_stream(folder / "inbox"), DRAIN_TRIGGER)

    assert count_rows_by_value(monitor.read(), "stage_key", "message_count") == {
        ("malformed", 3): 1
    }


def test_staging_raises_when_checkpoint_is_missing(folder, tmp_path):
    write_stream_input(
        tmp_path / "inbox", records(make_envelope("orders", "INSERT", {"id": "1"}))
    )
    messages_df = read_archive_stream(folder / "inbox")
    stage_stream(messages_df, folder / "area", folder / "checkpoint", DRAIN_TRIGGER)

    with pytest.raises(RuntimeError, match="no checkpoint"):
        stage_stream(
            messages_df, folder / "area", folder / "new checkpoint", DRAIN_TRIGGER
        )
