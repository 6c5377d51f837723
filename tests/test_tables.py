"""Tests for tables and the offset ledger, including retried and failed writes."""

import json
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from landfall.functions.table_columns import MAX_COLUMNS
from landfall.sinks.ledger import OffsetLedger
from landfall.sinks.tables import BatchTable, VersionedTable
from landfall.sinks.warehouse import Warehouse, columns_to_field_map
from tests.support import frame, count_rows_by_value

MESSAGE_OFFSET_SCHEMA = "topic string, msg_partition int, msg_offset bigint"


def test_append_skips_duplicate_batch_id(spark, folder):
    table = BatchTable(folder / "table")
    table.append(spark.range(2), batch=1)
    table.append(spark.range(5), batch=1)
    table.append(spark.range(1))

    assert count_rows_by_value(table.read(with_batch=True)) == Counter(
        [(0, 1), (1, 1), (0, 2)]
    )


def test_failed_write_leaves_only_previous_version(spark, folder):
    table = VersionedTable(folder / "table")
    table.write(spark.range(3))
    failing_df = table.read().select(
        F.when(F.col("id") == 2, F.raise_error("x")).cast("int")
    )

    with pytest.raises(PySparkException):
        table.write(failing_df.toDF("id"))
    assert count_rows_by_value(table.read()) == Counter([(0,), (1,), (2,)])
    assert table.numbers() == [0]


def test_reading_unwritten_table_raises_file_not_found(folder):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        VersionedTable(folder / "table").read()


def test_warehouse_avoids_column_name_collisions(spark, folder):
    fields = ["id", "ID", "a.b`c", "", "landed_batch", "table", "c0", "row_json"]
    row = {name: str(index) for index, name in enumerate(fields)}
    batches = [
        [("a", {"ID": "x"}), ("A", {"id": "y"}), ("007", {})],
        [("a", row), ("A", row)],
    ]
    warehouse = Warehouse(folder)
    for batch in batches:
        data = [(name, json.dumps(record), "origin") for name, record in batch]
        warehouse.append(
            frame(spark, "destination string, row_json string, _key string", *data)
        )

    assert count_rows_by_value(warehouse.read_fields(fields)) == Counter(
        (name, *map(record.get, fields)) for batch in batches for name, record in batch
    )


def test_warehouse_preserves_fields_beyond_column_limit(spark, folder):
    rows = [{"id": str(n), f"field {n}": "x"} for n in range(MAX_COLUMNS + 50)]
    data = [("wide", json.dumps(row)) for row in rows] + [("narrow", '{"id":"1"}')]
    warehouse = Warehouse(folder)
    warehouse.append(
        frame(spark, "destination string, row_json string", *data), files=1
    )

    wide_df = warehouse.table("wide").read()
    assert len(wide_df.columns) == MAX_COLUMNS + 1
    assert [
        field_map
        for (field_map,) in wide_df.sort(F.col("id").cast("int"))
        .select(columns_to_field_map(wide_df.schema[-2:]))
        .collect()
    ] == rows
    assert count_rows_by_value(warehouse.table("narrow").read()) == {("1",): 1}


def test_append_writes_all_shards_within_file_limit(spark, folder):
    data = [(f"shard_{n % 3}", json.dumps({"id": str(n)})) for n in range(60)]
    warehouse = Warehouse(folder)
    warehouse.append(
        frame(spark, "destination string, row_json string", *data), files=2
    )

    assert count_rows_by_value(warehouse.read_fields(["id"])) == Counter(
        (f"shard_{n % 3}", str(n)) for n in range(60)
    )
    assert all(
        len(warehouse.table(name).read().inputFiles()) <= 2
        for name in warehouse.names()
    )


def test_ledger_updates_are_monotonic_and_idempotent(spark, folder):
    ledger = OffsetLedger(folder / "ledger")
    ledger.start()
    ledger.record(
        frame(spark, MESSAGE_OFFSET_SCHEMA, ("a", 0, 2**31), ("a", 1, 7)), "first"
    )
    for _ in range(2):
        ledger.record(
            frame(spark, MESSAGE_OFFSET_SCHEMA, ("a", 1, 3), ("b", 0, 0)), "second"
        )
    ledger.start()

    first_end_offsets = '{"a":{"0":2147483649,"1":8}}'
    assert count_rows_by_value(
        ledger.read(), "start_offset", "end_offset", "status"
    ) == Counter(
        [
            ("earliest", "earliest", 1),
            ("earliest", first_end_offsets, 1),
            (first_end_offsets, '{"a":{"0":2147483649,"1":8},"b":{"0":1}}', 9),
        ]
    )


@pytest.mark.parametrize("position", ["latest", "[]", '{"a":5}', '{"a":{"x":1}}'])
def test_ledger_rejects_invalid_starting_offsets(folder, position):
    with pytest.raises(ValueError, match="not a position"):
        OffsetLedger(folder).start(position)
