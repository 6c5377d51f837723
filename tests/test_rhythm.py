"""Test volume forecasts against holdout data and anomaly detection against injected incidents."""

import random
from collections import Counter
from datetime import timedelta
from statistics import mean

import pytest

from landfall.operators.rhythm import predict
from landfall.plans.capacity.jobs import flag_abnormal_batches, forecast_hourly_volume
from landfall.sinks.tables import VersionedTable
from tests.support import (
    START_TIME,
    make_envelope,
    query_rows,
    record,
    count_rows_by_value,
    write_data_folder,
)


def feed(make_hourly_values, hours: int) -> list[dict]:
    """Build records for the given number of hours, timestamped at 30 minutes past each hour."""
    hourly_values = [
        (hour, value) for hour in range(hours) for value in make_hourly_values(hour)
    ]
    return [
        record(offset, value, msg_time=START_TIME + timedelta(hours=hour + 0.5))
        for offset, (hour, value) in enumerate(hourly_values)
    ]


@pytest.mark.parametrize(
    "data, busy_topics", [("sf0.1", 2), ("awkward", 0), ("empty", 0)]
)
def test_forecast_covers_last_day_and_beats_mean_baseline(
    spark, data_dirs, data, busy_topics
):
    query = """
        SELECT topic, date_trunc('hour', msg_time), count(DISTINCT (msg_partition, msg_offset))
        FROM change_messages GROUP BY ALL
    """
    counts = Counter(
        {(topic, hour): n for topic, hour, n in query_rows(query, data_dirs[data])}
    )
    days = sorted({hour.date() for _, hour in counts})
    topics = {topic for topic, _ in counts}

    forecast_rows = forecast_hourly_volume(spark, data_dirs[data]).collect()
    assert (
        len({row[:2] for row in forecast_rows})
        == len(forecast_rows)
        == 24 * len(topics)
    )
    for row in forecast_rows:
        assert (row.hour_start.date(), row.actual_count) == (days[-1], counts[row[:2]])
        assert 0 <= row.forecast < float("inf")

    training_counts = Counter(
        topic for topic, hour in counts.elements() if hour.date() < days[-1]
    )
    high_volume_topics = [topic for topic in topics if training_counts[topic] >= 10_000]
    assert len(high_volume_topics) == busy_topics
    for topic in high_volume_topics:
        hourly_mean = training_counts[topic] / (24 * (days[-1] - days[0]).days)
        topic_rows = [row for row in forecast_rows if row.topic == topic]
        forecast_mae = mean(abs(row.forecast - row.actual_count) for row in topic_rows)
        assert forecast_mae < mean(
            abs(hourly_mean - row.actual_count) for row in topic_rows
        )


def test_holdout_day_does_not_leak_into_saved_model(spark, folder, tmp_path):
    messages = feed(lambda hour: [None] * (hour % 24 if hour < 72 else 50), hours=96)
    messages[-1]["topic"] = "new"
    data_dir = write_data_folder(tmp_path / "data", change_messages=messages)
    forecast_df = forecast_hourly_volume(spark, data_dir, out_dir=folder.path)

    assert count_rows_by_value(
        forecast_df.selectExpr("topic", "hour(hour_start)", "forecast")
    ) == Counter(
        row for hour in range(24) for row in [("feed", hour, hour), ("new", hour, 0)]
    )
    model_df = VersionedTable(folder / "volume_model").read()
    assert count_rows_by_value(
        predict(forecast_df.drop("forecast"), model_df, ["topic"])
    ) == count_rows_by_value(forecast_df)


def test_flags_only_hours_with_injected_incidents(spark, tmp_path):
    incidents = {60: "stall", 99: "flood", 130: "mass_delete", 160: "delayed"}
    rng = random.Random(1)

    def make_hourly_values(hour: int) -> list:
        incident = incidents.get(hour)
        baseline_count = rng.binomialvariate(
            1000, 0.06 if 8 <= hour % 24 < 20 else 0.01
        )
        commit_second = 3600 * hour + (0 if incident == "delayed" else 1799)
        values = [
            make_envelope(
                "orders",
                rng.choice(["INSERT", "UPDATE"]),
                {"id": "1"},
                second=commit_second,
            )
            for _ in range({"stall": 0, "flood": 70}.get(incident, baseline_count))
        ]
        if incident == "mass_delete":
            values.append(
                make_envelope(
                    "orders", "DELETE", *[{"id": "1"}] * 500, second=commit_second
                )
            )
        return [*values, None]

    data_dir = write_data_folder(
        tmp_path, change_messages=feed(make_hourly_values, hours=240)
    )

    assert count_rows_by_value(
        flag_abnormal_batches(spark, data_dir), "hour_start", "findings"
    ) == Counter(
        (START_TIME + timedelta(hours=hour), incident)
        for hour, incident in incidents.items()
    )


def test_low_volume_table_stall_requires_consecutive_empty_hours(spark, tmp_path):
    empty_hours = [30, *range(100, 105)]
    envelope = make_envelope("coupons", "INSERT", {"id": "1"}, es=None)
    messages = feed(
        lambda hour: [] if hour in empty_hours else [envelope] * 4, hours=168
    )
    data_dir = write_data_folder(tmp_path, change_messages=messages)

    assert count_rows_by_value(
        flag_abnormal_batches(spark, data_dir), "hour_start", "findings"
    ) == Counter(
        (START_TIME + timedelta(hours=hour), "stall") for hour in empty_hours[1:]
    )


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_sparse_data_produces_no_anomalies(spark, data_dirs, data):
    assert flag_abnormal_batches(spark, data_dirs[data], threshold=8).isEmpty()
