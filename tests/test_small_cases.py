"""Test jobs on small inputs with explicit expected results. All data, valid or not, is synthetic."""

import json
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from landfall.plans.index import all_jobs
from tests.support import (
    START_TIME,
    make_envelope,
    record,
    records,
    count_rows_by_value,
    staged,
    write_data_folder,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a job on the given tables and count its result rows by the selected columns."""

    def run_job(
        job_name: str, *columns: str, options: dict | None = None, **tables
    ) -> Counter:
        data_dir = write_data_folder(tmp_path_factory.mktemp("data"), **tables)
        return count_rows_by_value(
            all_jobs()[job_name](spark, data_dir, **options or {}), *columns
        )

    return run_job


def bare(value: dict) -> str:
    """Serialize to JSON, writing strings prefixed with "=" as exact, unquoted numeric literals."""
    prefix, *segments = json.dumps(value).split('"=')
    return prefix + "".join(segment.replace('"', "", 1) for segment in segments)


@pytest.mark.parametrize(
    "name, columns, expected",
    [
        ("append_staged_inserts", ["id"], {("1",), ("2",)}),
        ("append_with_new_columns", ["row_count"], {(2,)}),
        ("append_partitioned_by_date", ["row_count", "id_count"], {(2, 2)}),
        ("merge_staged_updates", ["id"], {("1",), ("2",)}),
    ],
)
def test_new_input_adds_rows_and_redelivery_is_idempotent(
    run, tmp_path, name, columns, expected
):
    for row in ({"id": "1"}, {"id": "2"}, {"id": "1"}):
        lines = [
            line
            for change_type in ("INSERT", "UPDATE")
            for line in staged(f"key=shop-orders-{change_type}/a.txt", row)
        ]
        messages = records(make_envelope("orders", "INSERT", row))
        actual = run(
            name,
            *columns,
            options={"out_dir": str(tmp_path)},
            staged_lines=lines,
            change_messages=messages,
        )

    assert set(actual) == expected and (columns != ["id"] or actual.total() == 2)


def test_unquoted_amounts_preserve_precision(run):
    small_amount = "12345678.90"
    large_amount = "1234567890123456.78"
    rows = [
        {"id": "1", "amount": f"={small_amount}"},
        {"id": "=2.50", "amount": f"={large_amount}"},
    ]
    old_values = [{}, {"amount": "=1234567890123456.77"}]
    amount_column = {
        "db_name": "shop",
        "tbl_name": "orders",
        "col_name": "amount",
        "col_no": 1,
    }
    tables = {
        "change_messages": records(
            bare(make_envelope("orders", "UPDATE", *rows, old=old_values))
        ),
        "staged_lines": [
            line
            for change_type in ("INSERT", "UPDATE")
            for line in staged(f"key=shop-orders-{change_type}/a.txt", *map(bare, rows))
        ],
        "source_columns": [
            {**amount_column, "col_type": "decimal", "is_required": False}
        ],
    }

    for job_name in (
        "append_staged_inserts",
        "merge_staged_updates",
        "apply_changes_with_deletes",
    ):
        assert run(job_name, "id", "amount", **tables) == Counter(
            [("1", small_amount), ("2.50", large_amount)]
        )
    assert run("audit_column_changes", "old_value", "new_value", **tables) == {
        ("1234567890123456.77", large_amount): 1
    }
    assert run("validate_against_catalog", **tables) == {}
    assert run("stream_order_totals", "amount_sum", **tables) == {
        (Decimal(small_amount),): 1
    }


def test_unparseable_records_are_listed_for_refetch_unless_superseded(run):
    messages = [
        record(0, "{cut", msg_key=b"shop.orders:1"),
        record(1, make_envelope("orders", "UPDATE", {"id": "1"}, second=1)),
        record(
            2,
            make_envelope("orders", "UPDATE", data={"id": "2"}),
            msg_key=b"shop.orders:2",
        ),
        record(3, "{cut"),
        record(4, None, msg_key=b"no row"),
    ]

    assert run(
        "list_rows_to_refetch", "id", "msg_offset", "reason", change_messages=messages
    ) == Counter([("2", 2, "bad_data"), (None, 3, "malformed"), (None, 4, "malformed")])


def test_freshness_counts_messages_without_commit_time_or_table(run):
    messages = [
        record(0, make_envelope("orders", "INSERT", {"id": "1"}, second=9)),
        record(
            1, make_envelope("orders", "INSERT", {"id": "2"}, {"id": "3"}, second=5)
        ),
        record(2, make_envelope("orders", "INSERT", {"id": "4"}, es=None)),
        record(3, "{cut", msg_key=b"shop.orders:5"),
        record(4, "{cut"),
    ]
    ledger = [
        {"entry_id": 1, "job_name": "a", "end_offset": '{"feed":{"0":1}}', "status": 9}
    ]
    landed_until, complete_until = (
        START_TIME + timedelta(seconds=seconds) for seconds in (9, 5)
    )

    assert run(
        "measure_table_freshness", change_messages=messages, offset_ledger=ledger
    ) == Counter(
        [
            ("shop", "orders", 1, 3, landed_until, complete_until, 2),
            (None, None, 0, 0, None, None, 1),
        ]
    )


def test_infers_column_types_from_inserted_values(run):
    row = {
        "id": "3000000000",
        "amount": "=12345678.90",
        "at": "2024-03-09 01:02:03",
        "note": "abc",
    }
    messages = records(bare(make_envelope("t", "INSERT", row)))

    assert run(
        "propose_column_types", "col_name", "col_type", change_messages=messages
    ) == Counter(zip(row, ["bigint", "decimal", "datetime", "varchar"]))


def test_detects_monotonically_increasing_field_as_version_column(run):
    timestamps = [f"2024-03-09 00:00:0{n}" for n in range(4)]
    messages = records(
        *(
            make_envelope(
                "t",
                "UPDATE",
                {"id": "1", "utime": timestamps[n + 1], "due": timestamps[n % 2]},
                old=[{"utime": timestamps[n], "due": timestamps[1 - n % 2]}],
            )
            for n in range(3)
        )
    )

    assert run(
        "find_version_columns", "col_name", "is_version", change_messages=messages
    ) == Counter([("utime", True), ("due", False)])


def test_latest_declared_primary_key_applies_to_all_table_rows(run):
    def make_stock_change(
        change_type: str, second: int, key_columns: list, *rows: tuple
    ) -> dict:
        data = (dict(zip(["site", "goods_id", "updatetime"], row)) for row in rows)
        return make_envelope(
            "stock",
            change_type,
            *data,
            second=second,
            database="depot",
            pkNames=key_columns,
        )

    messages = records(
        make_stock_change(
            "UPDATE",
            2,
            ["site", "goods_id"],
            ("a|", "1", "t1"),
            ("a", "|1", "t1"),
            (None, "1", "t1"),
        ),
        make_stock_change(
            "INSERT", 1, ["site"], ("hub", "1", "t2"), ("hub", "2", "t1")
        ),
        make_stock_change("UPDATE", 3, [], ("hub", "1", "t1")),
        make_stock_change("DELETE", 4, None, ("hub", "2", "t3")),
    )
    existing_rows = [
        {"site": "hub", "goods_id": goods_id, "updatetime": "t9"}
        for goods_id in ("1", "1", "3", None)
    ]

    assert run(
        "merge_by_declared_keys",
        "key_text",
        "updatetime",
        depot_messages=messages,
        ods_stock=existing_rows,
    ) == Counter(
        [
            ("a||1", "t1"),
            ("a||1", "t1"),
            ("hub|1", "t2"),
            ("hub|2", "t1"),
            ("hub|3", "t9"),
            (None, "t9"),
        ]
    )


def test_missing_and_duplicate_rows_do_not_cancel_out(run):
    messages = records(
        bare(
            make_envelope(
                "t", "INSERT", {"id": "1", "fee": "=1.50", "note": None}, {"id": "2"}
            )
        )
    )
    json_rows = ['{"fee": "1.50", "id": "\\u0031"}'] * 2 + ['{"id": "2"']
    landed_rows = [
        {"stage_key": "shop-t-INSERT", "batch_no": 0, "row_json": row_json}
        for row_json in json_rows
    ]

    assert run("verify_landing", depot_messages=messages, depot_landed=landed_rows) == {
        ("shop-t-INSERT", 2, 3, 1, 1, 1, False): 1
    }
