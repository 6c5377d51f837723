"""Test replaying DDL statements against the column catalog and interleaved row changes."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.operators.envelopes import with_fields
from landfall.operators.mirror import extract_row_events
from landfall.operators.statements import (
    find_statements,
    merge_partial_changes,
    split_statements,
)
from landfall.plans.equivalent_sql import get_job_sql
from landfall.plans.live.jobs import stream_mirror_all_tables
from landfall.plans.schemas.jobs import replay_schema_statements
from landfall.runtime import materialize
from landfall.sinks.tables import VersionedTable
from landfall.sinks.warehouse import Warehouse
from tests.support import (
    make_envelope,
    messages,
    records,
    count_rows_by_value,
    run_sql,
    shuffled_rows,
    write_data_folder,
)

# Expected edits per statement, as (old_name, new_name, col_type, max_length, is_required, default).
DDL_CASES = {
    "ALTER TABLE `db`.`t`\n ADD COLUMN `a b` varchar(8) NOT NULL DEFAULT 'it''s, ok';": [
        (None, "a b", "varchar", 8, True, "it's, ok")
    ],
    "alter table t add p decimal(12,2) default 0.5, drop q, ADD INDEX i (p, r)": [
        (None, "p", "decimal", None, False, "0.5"),
        ("q", None, None, None, None, None),
    ],
    "/* tool */ ALTER TABLE t CHANGE a b INTEGER COMMENT 'NOT NULL, DEFAULT 1'": [
        ("a", "b", "int", None, False, None)
    ],
    "ALTER TABLE t RENAME COLUMN a TO b, MODIFY c bigint": [
        ("a", "b", None, None, None, None),
        ("c", "c", "bigint", None, False, None),
    ],
    "ALTER TABLE t ADD COLUMN (b INT DEFAULT -1, c DECIMAL(8, 2))": [
        (None, "b", "int", None, False, "-1"),
        (None, "c", "decimal", None, False, None),
    ],
    "ALTER TABLE t COMMENT 'x, DROP COLUMN a'": [],
    "ALTER TABLE t DROP PRIMARY KEY, RENAME TO u": [],
    "TRUNCATE TABLE t": [],
}


def make_ddl_envelope(sql: str, second: int, tbl_name: str = "t") -> dict:
    change_type = "TRUNCATE" if sql.startswith("TRUNCATE") else "ALTER"
    return make_envelope(
        tbl_name, change_type, second=second, data=None, isDdl=True, sql=sql
    )


def test_parses_ddl_clauses_into_column_edits(spark):
    messages_df = messages(
        spark, *(make_ddl_envelope(sql, 0, tbl_name=sql) for sql in DDL_CASES)
    )
    steps = split_statements(find_statements(messages_df)).sort("edit").collect()

    edits = {
        sql: [step.edit[-6:] for step in steps if step.edit and step.tbl_name == sql]
        for sql in DDL_CASES
    }
    assert edits == DDL_CASES
    assert [step.sql_text for step in steps if step.problem] == [
        "ALTER TABLE t DROP PRIMARY KEY, RENAME TO u"
    ]


def test_replay_handles_create_drop_and_partial_updates(spark, folder, tmp_path):
    change_messages = records(
        make_envelope(
            "t", "INSERT", {"id": "0", "old": "dropped with its table"}, second=0
        ),
        make_ddl_envelope("DROP TABLE IF EXISTS t", 0),
        make_ddl_envelope(
            "CREATE TABLE IF NOT EXISTS t (id int, a char(2), b int, PRIMARY KEY (id))",
            1,
        ),
        make_envelope(
            "t",
            "INSERT",
            {"id": "1", "a": "x", "b": "1"},
            {"id": "2", "a": "y"},
            second=1,
        ),
        make_ddl_envelope("create table if not exists `t` (ignored int)", 2),
        make_ddl_envelope(
            "ALTER TABLE t ADD d INT DEFAULT 7 FIRST, MODIFY b bigint AFTER id", 3
        ),
        make_envelope("t", "UPDATE", {"id": "1", "b": None}, second=4),
        make_envelope("t", "DELETE", {"id": "2", "a": "y"}, second=5),
        make_envelope("t", "INSERT", {"id": "2", "b": "2"}, second=6),
        make_ddl_envelope("CREATE TABLE gone (id int)", 1, "gone"),
        make_ddl_envelope("DROP TABLE gone;", 2, "gone"),
        make_ddl_envelope("CREATE TABLE u LIKE t", 7, "u"),
        make_ddl_envelope("ALTER TABLE t DROP a", 8) | {"es": None},
    )
    data_dir = write_data_folder(tmp_path / "in", change_messages=change_messages)
    report_df = replay_schema_statements(spark, data_dir, out_dir=folder.path)

    table_df = Warehouse(folder / "warehouse-0").table("ods_shop.t").read()
    assert count_rows_by_value(table_df, "id", "a", "b", "d") == Counter(
        [("1", "x", None, "7"), ("2", None, "2", None)]
    )
    assert count_rows_by_value(
        VersionedTable(folder / "source_columns").read(), "col_no", "col_name"
    ) == Counter(enumerate(["d", "id", "b", "a"], 1))
    assert count_rows_by_value(
        report_df.dropna(subset="sql_text"), "status", "sql_text"
    ) == Counter(
        [
            ("not_understood", "CREATE TABLE u LIKE t"),
            ("undated", "ALTER TABLE t DROP a"),
        ]
    )


def test_ddl_applies_in_commit_order_regardless_of_arrival_order(
    spark, folder, tmp_path
):
    ordered_envelopes = [
        make_envelope("t", "INSERT", {"id": "0", "code": "truncated"}, second=0),
        make_ddl_envelope("TRUNCATE TABLE t", 1),
        make_envelope("t", "INSERT", {"id": "1", "code": "old", "note": "a"}, second=2),
        make_ddl_envelope("ALTER TABLE t DROP code, RENAME COLUMN note TO remark", 3),
        make_ddl_envelope("ALTER TABLE t ADD code int DEFAULT 0", 4),
        make_envelope(
            "t",
            "INSERT",
            {"id": "2", "remark": "b", "code": None, "stray": "x"},
            second=5,
        ),
    ]
    source_columns = [
        {"db_name": "shop", "tbl_name": "t", "col_name": name, "col_no": col_no}
        | {"col_type": "varchar", "is_required": False}
        for col_no, name in enumerate(["id", "code", "note"], 1)
    ]
    out_of_order_messages = records(
        *reversed(ordered_envelopes), *ordered_envelopes[3:5], None
    )
    data_dir = write_data_folder(
        tmp_path / "in",
        change_messages=out_of_order_messages,
        source_columns=source_columns,
    )
    report_df = replay_schema_statements(spark, data_dir, out_dir=folder.path)

    table_df = Warehouse(folder / "warehouse-0").table("ods_shop.t").read()
    assert set(table_df.columns) == {"id", "remark", "code", "stray", "_committed_at"}
    assert count_rows_by_value(table_df, "id", "remark", "code") == Counter(
        [("1", "a", "0"), ("2", "b", None)]
    )
    catalog_df = VersionedTable(folder / "source_columns").read()
    assert count_rows_by_value(catalog_df, "col_no", "col_name", "col_type") == Counter(
        [(1, "id", "varchar"), (2, "remark", "varchar"), (3, "code", "int")]
    )
    assert count_rows_by_value(
        report_df, "col_name", "status", "filled_count"
    ) == Counter(
        [
            ("id", "kept", 2),
            ("code", "redefined", 1),
            ("note", "dropped", 0),
            ("remark", "added", 2),
            ("stray", "undeclared", 1),
        ]
    )


def test_wide_partial_changes_merge_without_shuffling_a_row_per_field(spark):
    rng = random.Random(1)
    envelopes = []
    expected_by_id = {}
    for second in range(200):
        row_id = str(rng.choice([7, rng.randrange(30)]))
        change_type = rng.choice(["INSERT", "DELETE", *["UPDATE"] * 4])
        column_indices = rng.choice(
            [range(40), range(25), range(15, 40), range(30, 10, -1)]
        )
        row = {"id": row_id} | {
            f"c{i}": rng.choice([None, str(second)]) for i in column_indices
        }
        envelopes.append(make_envelope("t", change_type, row, second=second))
        previous_row = expected_by_id.pop(row_id, {})
        if change_type != "DELETE":
            expected_by_id[row_id] = (
                previous_row if change_type == "UPDATE" else {}
            ) | row
    rng.shuffle(envelopes)
    changes_df = materialize(
        with_fields(extract_row_events(messages(spark, *envelopes)))
    )

    with shuffled_rows(spark) as shuffle_row_counts:
        merged_rows = (
            merge_partial_changes(changes_df)
            .select(F.col("fields")["id"], "fields")
            .collect()
        )

    assert (
        len(merged_rows) == len(expected_by_id) and dict(merged_rows) == expected_by_id
    )
    assert 0 < sum(shuffle_row_counts) <= 2 * len(envelopes)


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_replayed_tables_match_mirror_rows(spark, data_dirs, folder, data):
    replay_schema_statements(spark, data_dirs[data], out_dir=folder.path).collect()
    mirror_rows = run_sql(
        get_job_sql(stream_mirror_all_tables), data_dirs[data]
    ).to_pylist()

    replayed_df = (
        Warehouse(folder / "warehouse-0")
        .read_fields(["id", "updatetime"])
        .dropna(subset="id")
    )
    expected_rows = [
        (f"ods_{row['db_name']}.{row['tbl_name']}", row["id"], row["updatetime"])
        for row in mirror_rows
    ]
    assert count_rows_by_value(replayed_df, "destination", "id") == Counter(
        row[:2] for row in expected_rows
    )
    # If the latest update omits updatetime, the mirror has null but the replay keeps the prior value.
    assert count_rows_by_value(replayed_df) >= Counter(
        row for row in expected_rows if row[2] is not None
    )
