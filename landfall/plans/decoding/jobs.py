"""Decode, route and quarantine the archived messages in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.batch.quarantine import quarantine
from landfall.functions.routing import TABLE_PREFIX, UPDATE
from landfall.operators.envelopes import (
    MESSAGE_ID_COLUMNS,
    ARRIVAL_ORDER,
    CHANGE_ID_COLUMNS,
    ROW_KEY,
    TABLE,
    decode,
    field,
    extract_json_rows,
    with_fields,
    with_key_and_version,
)
from landfall.operators.merge import KEY, VERSION, last_per_key
from landfall.operators.rejects import summarize_routes
from landfall.runtime import resolve_output_folder
from landfall.sinks.tables import BatchTable
from landfall.sources.data_folder import read_messages


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's table and change type, and whether the record is well formed.

    Missing names default to ``none``. ``element_count`` is the length of ``data`` if it is an array.
    """
    return decode(read_messages(spark, data_dir)).select(
        *MESSAGE_ID_COLUMNS,
        "well_formed",
        *TABLE,
        "change_type",
        "stage_key",
        F.array_size("data").alias("element_count"),
    )


def explode_change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per changed source row, with its message id and position in that message."""
    field_count = F.size(F.array_distinct(F.map_keys("fields"))).alias("field_count")
    changes = with_fields(extract_json_rows(read_messages(spark, data_dir)))
    return changes.select(
        *CHANGE_ID_COLUMNS, "stage_key", field(KEY), field_count, "row_json"
    )


def route_change_rows(
    spark: SparkSession, data_dir: str, prefix: str = TABLE_PREFIX
) -> DataFrame:
    """Summarize where rows would be routed per table and change type, with and without merging."""
    return summarize_routes(decode(read_messages(spark, data_dir)), prefix)


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected records with their reason and raw bytes to prevent silent data loss.

    Message-level reasons are ``malformed``, ``no_data`` and ``bad_data``. Element-level reasons are
    ``null_row``, ``bad_row``, ``no_target`` and ``unsupported_type``. Rerunning the job appends
    rejects from new records only.
    """
    table = BatchTable(resolve_output_folder(spark, out_dir) / "quarantine")
    quarantine(read_messages(spark, data_dir), table)
    return table.read().select(*CHANGE_ID_COLUMNS, "reason")


def latest_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate updates to the latest version per table and id, breaking ties by last arrival."""
    updates = with_key_and_version(
        extract_json_rows(read_messages(spark, data_dir), types=[UPDATE])
    )
    order_by = [VERSION, *ARRIVAL_ORDER]
    latest_updates = last_per_key(
        updates.select(*ROW_KEY, *order_by, "row_json"), ROW_KEY, order_by
    )
    return latest_updates.drop("msg_time")
