"""Test message sources, streaming progress logging and column pruning."""

import json
import logging
import time
from datetime import datetime
from unittest import mock

import pytest

from landfall.plans.index import all_jobs
from landfall.sources.messages import (
    MESSAGE_SCHEMA,
    read_archive_stream,
    read_kafka_stream,
    format_starting_offsets,
)
from landfall.streaming.progress import ProgressLogListener
from landfall.streaming.runner import DRAIN_TRIGGER, run
from tests.support import write_stream_input, get_final_plan, frame, records


def test_kafka_source_reads_from_earliest_offsets_into_message_schema(spark):
    mock_spark = mock.Mock()
    reader = mock_spark.readStream.format.return_value
    reader.options.return_value.load.return_value = spark.sql(
        "SELECT X'6B' key, X'76' value, 'a' topic, 1 partition, 2L offset, "
        "TIMESTAMP '2024-03-10 02:30:00.000001Z' timestamp, 0 timestampType"
    )
    messages_df = read_kafka_stream(
        mock_spark, "broker.invalid:9092", ["a", "b"], {"minPartitions": "9"}
    )

    reader.options.assert_called_once_with(
        **{"kafka.bootstrap.servers": "broker.invalid:9092"},
        subscribe="a,b",
        startingOffsets="earliest",
        minPartitions="9",
    )
    assert messages_df.dtypes == frame(spark, MESSAGE_SCHEMA).dtypes
    assert messages_df.first() == (
        b"k",
        b"v",
        "a",
        1,
        2,
        datetime(2024, 3, 10, 2, 30, 0, 1),
        0,
    )


def test_starting_offsets_cover_exactly_the_subscribed_partitions():
    offsets = format_starting_offsets(
        '{"a":{"1":2147483649},"gone":{"0":5}}', {"a": 2, "b": 1}
    )

    assert json.loads(offsets) == {"a": {"0": -2, "1": 2147483649}, "b": {"0": -2}}
    assert format_starting_offsets("earliest", {"a": 2}) == "earliest"


def test_listener_logs_query_start_progress_and_termination(
    spark, folder, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "landfall")
    write_stream_input(tmp_path / "inbox", records("{}"))
    listener = ProgressLogListener()
    spark.streams.addListener(listener)
    try:
        run(
            read_archive_stream(folder / "inbox").writeStream.format("noop"),
            folder / "progress",
            DRAIN_TRIGGER,
        )
        deadline = time.monotonic() + 30
        while " ended" not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.05)
    finally:
        spark.streams.removeListener(listener)

    assert all(text in caplog.text for text in (" started", ", batch 0, ", " ended"))


@pytest.mark.parametrize("name", ["find_offset_gaps", "measure_consumer_lag"])
def test_offset_reports_prune_message_value_column(spark, data_dirs, name):
    plan = get_final_plan(all_jobs()[name](spark, data_dirs["sf0.001"]))

    assert "msg_offset" in plan and "msg_value" not in plan
