"""Tests for job side outputs and idempotent reruns."""

import json
from collections import Counter

import pytest

from landfall.plans.index import all_jobs
from landfall.sinks.error_area import ErrorArea
from landfall.sinks.tables import BatchTable, VersionedTable
from tests.support import assert_matches_sql, query_rows, count_rows_by_value


@pytest.fixture
def run(spark, data_dirs, folder):
    return lambda name: all_jobs()[name](
        spark, data_dirs["awkward"], out_dir=folder.path
    )


@pytest.fixture
def expected(data_dirs):
    return lambda statement: Counter(query_rows(statement, data_dirs["awkward"]))


@pytest.mark.parametrize(
    "name",
    [
        "append_partitioned_by_date",
        "append_staged_inserts",
        "apply_changes_with_deletes",
        "quarantine_bad_messages",
        "snapshot_per_batch",
    ],
)
def test_rerun_into_same_directory_is_idempotent(run, data_dirs, name):
    run(name)

    assert_matches_sql(run(name), all_jobs()[name], data_dirs["awkward"])


def test_quarantine_preserves_raw_bytes_of_malformed_messages(run, expected, folder):
    run("quarantine_bad_messages")

    malformed_df = (
        BatchTable(folder / "quarantine").read().filter("reason = 'malformed'")
    )
    assert count_rows_by_value(malformed_df, "content") == expected(
        "SELECT msg_value FROM envelopes WHERE doc IS NULL"
    )


def test_stream_merge_writes_unapplied_rows_to_error_area(run, expected, folder):
    run("land_change_stream_with_updates")

    errors_df = ErrorArea(folder / "errors").read().filter("stage_key != 'unreadable'")
    assert count_rows_by_value(errors_df, "stage_key") == expected("""
        SELECT stage_key FROM change_rows
        WHERE id IS NULL OR stage_key NOT SIMILAR TO 'shop-(orders|goods|members)-(INSERT|UPDATE)'
    """)


def test_replayed_batch_quarantines_malformed_lines_once(run, expected, folder):
    run("replay_staged_batch")

    assert count_rows_by_value(
        BatchTable(folder / "broken_lines").read(), "line_text"
    ) == expected("SELECT line_text FROM waiting_lines WHERE row_json IS NULL")


def test_order_changes_without_id_are_retained(run, expected, folder):
    run("apply_changes_with_deletes")

    missing_id_df = VersionedTable(folder / "changes_without_id").read()
    assert count_rows_by_value(missing_id_df, "msg_offset", "row_pos") == expected("""
        SELECT msg_offset, row_pos FROM change_rows
        WHERE id IS NULL AND stage_key SIMILAR TO 'shop-orders-(INSERT|UPDATE|DELETE)'
    """)


def test_every_validated_row_is_either_accepted_or_quarantined(run, expected, folder):
    key_cols = ["topic", "msg_partition", "msg_offset", "row_pos"]
    invalid_keys = count_rows_by_value(
        run("validate_against_catalog").select(*key_cols).distinct()
    )

    accepted_df = (
        VersionedTable(folder / "checked_rows").read().filter("outcome = 'accepted'")
    )
    assert count_rows_by_value(accepted_df, *key_cols) + invalid_keys == expected(f"""
        SELECT DISTINCT {", ".join(key_cols)} FROM change_rows
        WHERE change_type IN ('INSERT', 'UPDATE')
    """)


def test_rows_with_failed_casts_retain_original_strings(run, expected, folder):
    typed_df = run("cast_orders_to_declared_types")

    rejected_rows = count_rows_by_value(
        VersionedTable(folder / "rejected_orders").read().drop("bad_columns")
    )
    assert rejected_rows <= expected("SELECT * FROM ods_orders")
    assert rejected_rows.total() == typed_df.filter("bad_columns != ''").count() > 0


def test_cascade_delete_retains_exactly_the_unaffected_members(run, expected, folder):
    deleted_ids = count_rows_by_value(run("cascade_member_deletes"), "id")

    members = expected("SELECT * FROM ods_members")
    assert count_rows_by_value(VersionedTable(folder / "ods_members").read()) == {
        row: count for row, count in members.items() if row[:1] not in deleted_ids
    }


def test_snapshot_diff_messages_are_written_as_json_lines(spark, run, folder):
    changes_df = run("diff_snapshots_to_messages")

    messages = [
        json.loads(row.value)
        for row in spark.read.text((folder / "messages").path).collect()
    ]
    assert Counter(
        (msg["data"][0]["id"], msg["type"]) for msg in messages
    ) == count_rows_by_value(changes_df, "id", "change_type")
