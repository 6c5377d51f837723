"""Audit the CDC feed for field-level changes, out-of-order events and lost changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import prepend_key_hash
from landfall.functions.json_text import deduplicate_entries
from landfall.functions.routing import DELETE, INSERT, ROW_CHANGE_TYPES, UPDATE
from landfall.functions.times import from_millis
from landfall.operators.envelopes import (
    MESSAGE_ID_COLUMNS,
    ARRIVAL_ORDER,
    COMMIT_ORDER,
    CHANGE_ID_COLUMNS,
    ROW_KEY,
    TABLE,
    has_unreadable_rows,
    parse_record_key,
)
from landfall.operators.merge import KEY, VERSION, last_per_key
from landfall.operators.sequences import Walk, running_max, latest
from landfall.runtime import checkpoint


def extract_changed_fields(updates: DataFrame) -> DataFrame:
    """Return one row per field that an update actually changed, with its old and new values."""
    old_entries = deduplicate_entries(F.col("old_fields"))
    field_diffs = F.transform(
        old_entries,
        lambda entry: F.struct(
            entry["key"].alias("field_name"),
            entry["value"].alias("old_value"),
            F.col("fields")[entry["key"]].alias("new_value"),
        ),
    )
    return (
        updates.select(*CHANGE_ID_COLUMNS, *ROW_KEY, F.inline(field_diffs))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .distinct()
    )


def find_out_of_order(changes: DataFrame) -> DataFrame:
    """Find changes that arrived after a change to the same row with a later updatetime."""
    versions = changes.filter(F.col(VERSION).isNotNull()).select(
        *ROW_KEY, *ARRIVAL_ORDER, VERSION
    )
    return (
        Walk.through(versions.distinct(), ROW_KEY, ARRIVAL_ORDER)
        .look_back(newest_before=running_max(F.col(VERSION)))
        .filter(F.col(VERSION) < F.col("newest_before"))
        .select(*CHANGE_ID_COLUMNS, *ROW_KEY, VERSION, "newest_before")
    )


def find_broken_chains(changes: DataFrame) -> DataFrame:
    """Find changes inconsistent with their row's previous change. Expects deduplicated input.

    ``finding`` is ``double_insert`` for an insert of an existing row, ``after_delete`` for a
    non-insert change to a deleted row, or ``lost_update`` for an update that overwrote an unseen
    version.
    """
    history = changes.filter(F.col("commit_ms").isNotNull()).select(
        *ROW_KEY,
        *COMMIT_ORDER,
        "change_type",
        VERSION,
        F.col("old_fields")[VERSION].alias("overwritten"),
    )
    ordered_changes = Walk.through(checkpoint(history), ROW_KEY, COMMIT_ORDER)
    change_type = F.col("change_type")
    old_version = F.col("overwritten")
    was_deleted = F.col("before.change_type") == DELETE
    has_version_gap = old_version.isNotNull() & ~old_version.eqNullSafe(
        F.col("before")[VERSION]
    )
    finding = (
        F.when(change_type == INSERT, F.when(~was_deleted, "double_insert"))
        .when(was_deleted, "after_delete")
        .when((change_type == UPDATE) & has_version_gap, "lost_update")
    )
    return (
        ordered_changes.look_back(before=latest(F.struct("change_type", VERSION)))
        .filter(F.col("before").isNotNull() & finding.isNotNull())
        .select(*CHANGE_ID_COLUMNS, *ROW_KEY, finding.alias("finding"))
    )


def find_id_changes(updates: DataFrame) -> DataFrame:
    """Map each ``former_id`` in a table to the ``id`` it was most recently changed to."""
    former_id = F.col("old_fields")[KEY].alias("former_id")
    id_changes = updates.filter("is_named").select(
        *TABLE, former_id, *COMMIT_ORDER, KEY
    )
    id_changes = id_changes.filter(F.col("former_id") != F.col(KEY))
    return last_per_key(id_changes, [*TABLE, "former_id"], COMMIT_ORDER).select(
        *TABLE, "former_id", KEY
    )


def find_lost_changes(envelopes: DataFrame) -> DataFrame:
    """Find source rows whose latest known change is in an unparseable record.

    The ``reason`` is ``malformed``, or ``bad_data`` if ``data`` is not an array. The record key
    still identifies the record's first row, but no others. A valid change to that row committed at
    or after the record's timestamp supersedes the lost change. Returns each row with its latest
    lost record and the reason. A lost record whose key identifies no row is reported separately,
    with null key columns.
    """
    is_lost = F.col("is_lost")
    is_change = F.col("is_named") & F.col("change_type").isin(*ROW_CHANGE_TYPES)
    changed_keys = F.transform(
        "data", lambda row: F.struct(*TABLE, row[KEY].alias(KEY))
    )
    row_keys = F.when(is_lost, F.array(F.struct(*parse_record_key()))).when(
        is_change, changed_keys
    )
    reason = (
        F.when(F.col("well_formed"), "bad_data").otherwise("malformed").alias("reason")
    )
    lost_record = F.when(
        is_lost,
        F.struct(F.col("msg_time").alias("lost_at"), *MESSAGE_ID_COLUMNS, reason),
    )
    return (
        envelopes.withColumn("is_lost", has_unreadable_rows())
        .select(
            F.inline(row_keys),
            lost_record.alias("lost"),
            F.when(~is_lost, F.col("commit_ms")).alias("commit_ms"),
        )
        .filter(F.col("lost").isNotNull() | F.col(KEY).isNotNull())
        .groupBy(
            *prepend_key_hash(*ROW_KEY), F.when(F.col(KEY).isNull(), F.col("lost"))
        )
        .agg(
            F.max("lost").alias("lost"),
            from_millis(F.max("commit_ms")).alias("last_commit_at"),
        )
        .filter(
            F.coalesce(
                F.col("last_commit_at") < F.col("lost.lost_at"), F.isnotnull("lost")
            )
        )
        .select(*ROW_KEY, "lost.*", "last_commit_at")
    )
