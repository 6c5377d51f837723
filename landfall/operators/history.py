"""Row history operators: SCD Type 2 versions, snapshots, net changes and as-of joins.

All ``changes`` arguments are change rows already filtered by
:func:`landfall.operators.envelopes.filter_keyed_changes`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.json_text import split_json_members
from landfall.functions.routing import DELETE, INSERT, UPDATE
from landfall.functions.table_columns import project_fields
from landfall.functions.times import from_millis
from landfall.operators.envelopes import COMMIT_ORDER, ROW_KEY, field
from landfall.operators.merge import (
    KEY,
    VERSION,
    first_per_key,
    last_per_key,
    get_unmatched_rows,
)
from landfall.operators.sequences import Walk, latest, total
from landfall.runtime import materialize

_SHARD_NAME_PATTERN = r"(?s)\A(.+)_([0-9]+)\z"


def materialize_latest_changes(changes: DataFrame, schema: StructType) -> DataFrame:
    """Materialize the last committed change per id, projected to ``schema`` and ``change_type``."""
    row = F.struct(*project_fields(schema)).alias("row")
    candidates = changes.select(KEY, *COMMIT_ORDER, "change_type", row)
    return materialize(
        last_per_key(candidates, [KEY], COMMIT_ORDER).select("row.*", "change_type")
    )


def build_versions(changes: DataFrame, tracked_fields: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each id.

    A version is valid from its commit time until the next version or delete. An insert or update
    opens a new version unless its tracked fields are unchanged from the previous row.
    """
    is_live = (F.col("change_type") != DELETE).alias("is_live")
    state = F.struct(is_live, *map(field, tracked_fields)).alias("state")
    events = changes.filter(F.col("commit_ms").isNotNull()).select(
        KEY, *COMMIT_ORDER, state
    )
    ordered_scan = Walk.through(events.distinct(), [KEY], COMMIT_ORDER)
    transitions = ordered_scan.look_back(before=latest(F.col("state")))
    transitions = transitions.filter(~F.col("state").eqNullSafe(F.col("before"))).drop(
        "before"
    )
    opens_version = F.col("state.is_live")
    numbered = ordered_scan.again(transitions).look_back(
        opened=total(opens_version.cast("bigint"))
    )

    # Every transition closes the previous version; a non-delete also opens the next one.
    prev_version = F.coalesce("opened", F.lit(0))
    commit_time = from_millis(F.col("commit_ms"))
    affected_versions = F.when(
        opens_version, F.array(prev_version, prev_version + 1)
    ).otherwise(F.array(prev_version))
    is_new_version = F.col("version_no") > prev_version
    return (
        numbered.withColumn("version_no", F.explode(affected_versions))
        .groupBy(KEY, "version_no")
        .agg(
            F.max(F.when(is_new_version, F.col("state"))).alias("state"),
            F.min(F.when(is_new_version, commit_time)).alias("valid_from"),
            F.min(F.when(~is_new_version, commit_time)).alias("valid_to"),
        )
        .filter(F.col("version_no") > 0)
        .select(KEY, "version_no", "state.*", "valid_from", "valid_to")
        .drop("is_live")
    )


def build_daily_snapshots(
    stored: DataFrame,
    changes: DataFrame,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Build an end-of-day snapshot for each ``snapshot_date`` from the changes received by then.

    Changes are first reduced to one per id and day, so each window holds at most one row per day.
    Each row is then exploded across the dates on which it is valid.
    """
    row = F.struct(*project_fields(stored.schema)).alias("row")
    key_window = Window.partitionBy(KEY).orderBy("since")
    intervals = materialize(
        changes.groupBy(KEY, F.col("msg_time").cast("date").alias("since"))
        .agg(F.max(F.struct(*COMMIT_ORDER, "change_type", row)).alias("change"))
        .withColumns(
            {
                "change": F.max("change").over(key_window),
                "before": F.lead("since").over(key_window),
                "is_first": F.lag("since").over(key_window).isNull(),
            }
        )
    )

    def explode_dates(valid_from: Column) -> Column:
        valid_through = F.coalesce(
            F.date_sub("before", 1), F.lit(end_date).cast("date")
        )
        return F.explode(
            F.when(valid_from <= valid_through, F.sequence(valid_from, valid_through))
        ).alias("snapshot_date")

    first_changes = intervals.filter("is_first").select(
        KEY, F.col("since").alias("before")
    )
    carried_forward = stored.join(first_changes, KEY, "left").select(
        explode_dates(F.lit(start_date).cast("date")), *stored.columns
    )
    changed = intervals.filter(F.col("change.change_type") != DELETE)
    return carried_forward.unionByName(
        changed.select(explode_dates(F.col("since")), "change.row.*")
    )


def roll_back_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Roll back changes already applied to a table; ``undone`` holds the reverted change type.

    The earliest change per id determines its prior state: no row for an insert, the deleted row for
    a delete, and the row with its overwritten values restored for an update.
    """

    def get_previous_value(name: str) -> Column:
        was_changed = (F.col("change_type") == UPDATE) & F.map_contains_key(
            "old_fields", name
        )
        return (
            F.when(was_changed, F.col("old_fields")[name])
            .otherwise(field(name))
            .alias(name)
        )

    row = F.struct(
        *(KEY if name == KEY else get_previous_value(name) for name in table.columns)
    ).alias("row")
    candidates = changes.select(
        KEY, *COMMIT_ORDER, F.col("change_type").alias("undone"), row
    )
    restored = materialize(
        first_per_key(candidates, [KEY], COMMIT_ORDER).select("row.*", "undone")
    )
    return get_unmatched_rows(table, restored).unionByName(
        restored.filter(F.col("undone") != INSERT), allowMissingColumns=True
    )


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Collapse each source row's changes, which must include ``row_json``, into one net change.

    A row that was inserted and then deleted is dropped. The resulting ``row_json`` holds the latest
    value of each field.
    """
    # Among changes with the same field set, only the latest can supply a value. Pre-aggregating
    # reduces a hot key to a few field sets before the window below.
    field_sets = changes.groupBy(
        *ROW_KEY, F.sort_array(F.json_object_keys("row_json"))
    ).agg(
        F.count("*").alias("change_count"),
        F.min(F.struct(*COMMIT_ORDER, "change_type")).alias("first"),
        F.max(F.struct(*COMMIT_ORDER, "change_type", VERSION, "row_json")).alias(
            "last"
        ),
    )
    key_window = Window.partitionBy(*ROW_KEY).orderBy("last")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    was_inserted = F.min("first").over(full_window)["change_type"] == INSERT
    is_deleted = F.last("last.change_type").over(full_window) == DELETE
    net_type = (
        F.when(is_deleted, F.when(~was_inserted, DELETE))
        .when(was_inserted, INSERT)
        .otherwise(UPDATE)
    )
    ranked = field_sets.select(
        *ROW_KEY,
        net_type.alias("net_type"),
        F.sum("change_count").over(full_window).alias("change_count"),
        F.last(f"last.{VERSION}").over(full_window).alias(VERSION),
        F.row_number().over(key_window).alias("recency"),
        (F.count("*").over(full_window) == 1).alias("is_only_shape"),
        "last.row_json",
    )
    return _merge_json_objects(ranked.filter(F.col("net_type").isNotNull()))


def _merge_json_objects(field_sets: DataFrame) -> DataFrame:
    """Merge each source row's JSON objects, keeping each field's highest-``recency`` value."""
    group_cols = [*ROW_KEY, "net_type", "change_count", VERSION]
    row_json = F.col("row_json")
    object_body = F.substr(row_json, F.lit(2), F.length(row_json) - 2)
    unsplit = F.array(
        F.struct(F.lit("").alias("field_name"), object_body.alias("member"))
    )
    members = F.when(F.col("is_only_shape"), unsplit).otherwise(
        split_json_members(row_json)
    )
    merged_body = F.array_join(F.sort_array(F.collect_list("member")), ",")
    return (
        field_sets.select(*group_cols, "recency", F.inline(members))
        .groupBy(*group_cols, "field_name")
        .agg(F.max_by("member", "recency").alias("member"))
        .groupBy(*group_cols)
        .agg(F.concat(F.lit("{"), merged_body, F.lit("}")).alias("row_json"))
    )


def may_reference_shard() -> Column:
    """Check whether a message could belong to a sharded table, without parsing it."""
    return F.col("msg_value").cast("string").rlike(r'_[0-9]+"|\\u')


def merge_shards(changes: DataFrame) -> DataFrame:
    """Combine the live rows of ``<logical_table>_<shard>`` tables under their logical table name.

    ``shard_count`` is the number of shards in which the same id is live.
    """
    sharded = changes.filter(F.col("tbl_name").rlike(_SHARD_NAME_PATTERN)).select(
        *ROW_KEY, *COMMIT_ORDER, "change_type", VERSION, "row_json"
    )
    live_rows = last_per_key(sharded, ROW_KEY, COMMIT_ORDER).filter(
        F.col("change_type") != DELETE
    )
    logical_table = F.regexp_extract("tbl_name", _SHARD_NAME_PATTERN, 1)
    # After deduplication, each window holds at most one row per shard.
    key_window = Window.partitionBy("db_name", logical_table, KEY)
    return live_rows.select(
        "db_name",
        logical_table.alias("logical_table"),
        F.regexp_extract("tbl_name", _SHARD_NAME_PATTERN, 2).alias("shard"),
        KEY,
        VERSION,
        F.count("*").over(key_window).alias("shard_count"),
        "row_json",
    )


def look_up_as_of(
    events: DataFrame, key_col: str, time_col: str, version_col: str
) -> DataFrame:
    """Return each probe row with its key's version as of the probe's time, or null if none exists.

    ``events`` holds both sides of the as-of join: version rows, at most one per key and time, and
    probe rows, whose ``version_col`` is null. A single ordered scan over both avoids joining each
    probe to every version.
    """
    flagged = events.withColumn("is_probe", F.col(version_col).isNull())
    ordered_scan = Walk.through(flagged, [key_col], [time_col, "is_probe"])
    resolved = ordered_scan.look_back(**{version_col: latest(F.col(version_col))})
    return resolved.filter("is_probe").select(*events.columns)
