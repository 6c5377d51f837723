"""Tests for publishing landed tables to the Spark session catalog."""

import json
import uuid
from collections import Counter

import pytest

from landfall.sinks.catalog import (
    append_batch,
    to_catalog_name,
    register_batch,
    register_version,
)
from landfall.sinks.tables import VersionedTable
from landfall.sinks.warehouse import Warehouse
from tests.support import frame, count_rows_by_value


@pytest.fixture
def database(spark) -> str:
    name = f"db_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def make_destination_rows(spark, destination: str, *rows: dict):
    serialized_rows = [(destination, json.dumps(row)) for row in rows]
    return frame(spark, "destination string, row_json string", *serialized_rows)


def test_catalog_names_avoid_metastore_collisions():
    names = ["ods.a_b", "ods.a-b", "ods.a/b", "ods.A_b", "ods.a.b"]

    assert to_catalog_name(names[0]) == "`ods`.`a_b`"
    assert len({to_catalog_name(name).lower() for name in names}) == len(names)


@pytest.mark.parametrize("publish", [register_batch, append_batch])
def test_publish_creates_table_evolves_schema_and_is_idempotent(spark, folder, publish):
    name = f"db_{uuid.uuid4().hex}.orders"
    warehouse = Warehouse(folder, publish)
    warehouse.append(make_destination_rows(spark, name, {"id": "1"}), batch=1)
    for _ in range(2):
        warehouse.append(
            make_destination_rows(spark, name, *[{"note": "x", "id": "2"}] * 2), batch=2
        )

    assert count_rows_by_value(spark.table(name), "id", "note") == {
        ("1", None): 1,
        ("2", "x"): 2,
    }


@pytest.mark.parametrize("publish", [register_batch, append_batch])
def test_preserves_partitions_when_table_name_has_special_characters(
    spark, folder, database, publish
):
    name = f"{database}.zone/rates"
    df = make_destination_rows(spark, name, {"id": "1"}).selectExpr(
        "*", "'2024-03-09' AS day"
    )
    Warehouse(folder, publish).append(df, partition_by=["day"])

    assert count_rows_by_value(spark.table(to_catalog_name(name)), "id", "day") == {
        ("1", "2024-03-09"): 1
    }
    assert spark.sql(f"SHOW PARTITIONS {to_catalog_name(name)}").count() == 1


def test_append_to_existing_typed_table_matches_columns_by_name(
    spark, folder, database
):
    name = f"{database}.orders"
    schema = "remark string, tags array<string>, ID bigint"
    frame(spark, schema, ("old", None, 1)).write.format("orc").saveAsTable(name)
    Warehouse(folder, append_batch).append(
        make_destination_rows(spark, name, {"id": "2", "tags": ["a"]})
    )

    stored_df = spark.table(name).selectExpr("id", "remark", "get(tags, 0)")
    assert count_rows_by_value(stored_df) == Counter([(1, "old", None), (2, None, "a")])


def test_register_does_not_overwrite_unrelated_table(spark, folder, database):
    name = f"{database}.orders"
    table = VersionedTable(folder / "orders")
    frame(spark, "id string", ("theirs",)).write.saveAsTable(name)
    table.write(frame(spark, "id string, more string", ("ours", None)))

    with pytest.raises(ValueError, match="for other data"):
        register_version(table, name)
    assert count_rows_by_value(spark.table(name)) == {("theirs",): 1}


def test_registered_table_can_be_rolled_back(spark, folder, database):
    name = f"{database}.orders"
    table = VersionedTable(folder / "orders")
    for value in ("good", "bad"):
        table.write(frame(spark, "id string", (value,)))
        register_version(table, name)
        assert count_rows_by_value(spark.table(name)) == {(value,): 1}

    register_version(table, name, version=0)
    assert count_rows_by_value(spark.table(name)) == {("good",): 1}
