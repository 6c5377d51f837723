"""Validate jobs with approximate or non-unique results against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from landfall.operators.staged import sample_per_folder
from landfall.plans.capacity import jobs as capacity
from landfall.plans.staging import jobs as staging
from tests.support import (
    make_envelope,
    frame,
    to_epoch_millis,
    query_rows,
    records,
    count_rows_by_value,
    write_data_folder,
)

parametrize_datasets = pytest.mark.parametrize("data", ["sf0.1", "awkward", "empty"])


@parametrize_datasets
def test_distinct_id_estimates_are_within_five_percent(spark, data_dirs, data):
    ids_by_group = defaultdict(list)
    statement = (
        "SELECT db_name, tbl_name, msg_time, id FROM change_rows WHERE id IS NOT NULL"
    )
    for db_name, tbl_name, msg_time, row_id in query_rows(statement, data_dirs[data]):
        for day in (str(msg_time.date()), "all"):
            ids_by_group[db_name, tbl_name, day].append(row_id)

    result = capacity.estimate_changed_rows(spark, data_dirs[data]).collect()
    assert sorted(row[:3] for row in result) == sorted(ids_by_group)
    for row in result:
        assert row.row_count == len(ids_by_group[row[:3]])
        assert row.id_estimate == pytest.approx(
            len(set(ids_by_group[row[:3]])), rel=0.05, abs=2
        )


@parametrize_datasets
def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data_dirs, data):
    delays_by_group = defaultdict(list)
    statement = "SELECT topic, msg_time, es FROM envelopes WHERE es IS NOT NULL"
    for topic, msg_time, commit_ms in query_rows(statement, data_dirs[data]):
        delays_by_group[topic, msg_time.date()].append(
            to_epoch_millis(msg_time) - commit_ms
        )

    result = capacity.estimate_delay_percentiles(spark, data_dirs[data]).collect()
    assert sorted(row[:2] for row in result) == sorted(delays_by_group)
    for row in result:
        delays = sorted(delays_by_group[row[:2]])
        assert (row.message_count, row.max_delay_ms) == (len(delays), delays[-1])
        assert row.p50_ms <= row.p95_ms <= row.p99_ms
        for quantile, delay in {
            0.5: row.p50_ms,
            0.95: row.p95_ms,
            0.99: row.p99_ms,
        }.items():
            ranks = range(
                bisect_left(delays, delay) + 1, bisect_right(delays, delay) + 1
            )
            assert any(
                abs(rank - quantile * len(delays)) <= 0.005 * len(delays) + 1
                for rank in ranks
            )


@parametrize_datasets
def test_hot_rows_include_all_heavy_hitters_and_exclude_rare_keys(
    spark, data_dirs, data
):
    statement = "SELECT db_name, tbl_name, id FROM change_rows WHERE id IS NOT NULL"
    changes = query_rows(statement, data_dirs[data])
    key_counts = Counter(changes)
    table_counts = Counter(change[:2] for change in changes)

    result = capacity.find_hot_rows(spark, data_dirs[data]).collect()
    hot_keys = {row[:3] for row in result}
    assert len(hot_keys) == len(result)
    assert hot_keys >= {
        key for key, count in key_counts.items() if 100 * count >= table_counts[key[:2]]
    }
    for row in result:
        assert row.table_rows == table_counts[row[:2]] <= 200 * key_counts[row[:3]]
        assert 200 * abs(row.change_estimate - key_counts[row[:3]]) <= row.table_rows


@parametrize_datasets
def test_samples_expected_number_of_input_rows_without_replacement(
    spark, data_dirs, data
):
    columns = ["stage_key", "file_name", "line_no", "line_text"]
    statement = (
        f"SELECT {', '.join(columns)} FROM waiting_lines WHERE row_json IS NOT NULL"
    )
    staged_rows = query_rows(statement, data_dirs[data])
    folder_sizes = Counter(row[0] for row in staged_rows)

    sample_df = staging.sample_rows_per_folder(spark, data_dirs[data])
    assert count_rows_by_value(sample_df, *columns) <= Counter(staged_rows)
    assert count_rows_by_value(
        sample_df, "stage_key", "folder_rows", "draw_no"
    ) == Counter(
        (key, size, draw + 1)
        for key, size in folder_sizes.items()
        for draw in range(min(size, 20))
    )


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    lines = [(f"f{n // 10}", f"{n % 2}.txt", n % 10, "{}") for n in range(10_000)]
    schema = "stage_key string, file_name string, line_no bigint, line_text string"
    df = frame(spark, schema, *lines)
    sample_df = sample_per_folder(df, sample_size=3, seed=1)

    assert list(count_rows_by_value(sample_df, "line_no").values()) == pytest.approx(
        [300] * 10, abs=60
    )
    assert count_rows_by_value(
        sample_per_folder(df.repartition(5), 3, seed=1)
    ) == count_rows_by_value(sample_df)
    assert count_rows_by_value(sample_per_folder(df, 3, seed=2)) != count_rows_by_value(
        sample_df
    )


@parametrize_datasets
def test_compaction_preserves_line_and_byte_counts(spark, data_dirs, data):
    statement = """
        SELECT stage_key, count(DISTINCT file_name), count(*), sum(strlen(line_text))::BIGINT
        FROM waiting_lines GROUP BY ALL
    """
    result_df = staging.compact_staged_files(spark, data_dirs[data])

    assert count_rows_by_value(result_df.drop("files_after")) == Counter(
        query_rows(statement, data_dirs[data])
    )
    assert all(
        1 <= file_count <= 4
        for (file_count,) in count_rows_by_value(result_df, "files_after")
    )


def test_finds_hot_row_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    def make_message(message_no: int) -> dict:
        ids = ["hot", *(f"{message_no}/{row_pos}" for row_pos in range(99))]
        return make_envelope("orders", "UPDATE", *({"id": row_id} for row_id in ids))

    data_dir = write_data_folder(
        tmp_path, change_messages=records(*map(make_message, range(1000)))
    )

    [row] = capacity.find_hot_rows(spark, data_dir).collect()
    assert (row.id, row.table_rows) == ("hot", 100_000)
    assert row.change_estimate == pytest.approx(1000, abs=500)
