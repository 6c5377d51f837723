"""Merge a data folder's staged updates and messages into copies of its warehouse tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.batch.declared_keys import merge_keyed_tables
from landfall.batch.journal import Journal
from landfall.batch.staged_tables import merge_folder, preview_folder_merge
from landfall.batch.text_files import replace_line_feeds, restore_staging_area
from landfall.functions.routing import ROW_CHANGE_TYPES, UPDATE, build_stage_key
from landfall.functions.times import from_millis
from landfall.location import Location
from landfall.operators import merge, staged
from landfall.operators.envelopes import (
    ALL_FIELDS,
    COMMIT_ORDER,
    TABLE,
    change_rows,
    field,
    extract_json_rows,
    filter_keyed_changes,
    with_key_and_version,
)
from landfall.operators.history import (
    materialize_latest_changes,
    may_reference_shard,
    merge_shards,
)
from landfall.operators.merge import KEY, VERSION
from landfall.runtime import cached, materialize, resolve_output_folder
from landfall.shop import GOODS, MEMBERS, ORDERS
from landfall.sinks.error_area import ErrorArea
from landfall.sinks.folded import RANK, KeyedTable, Upkeep
from landfall.sinks.tables import DEFAULT_FILE_COUNT, VersionedTable
from landfall.sinks.warehouse import columns_to_field_map
from landfall.sources.data_folder import (
    DEPOT_MESSAGES,
    STAGED_LINES,
    read_messages,
    read_staged_lines,
    read_table,
)


def _read_staged_updates(
    spark: SparkSession,
    data_dir: str,
    source: tuple[str, str],
    fields: Sequence[str] | None = (),
) -> DataFrame:
    lines = staged.waiting_lines(
        read_staged_lines(spark, data_dir), [build_stage_key(source, UPDATE)]
    )
    return staged.parse_staged_rows(lines, fields)


def _get_or_create_copy(data_dir: str, name: str, out: Location) -> VersionedTable:
    """Return the job's copy of a warehouse table, creating it on first use."""
    table = VersionedTable(out / name)
    if not table.numbers():
        table.write(read_table(out.spark, data_dir, name))
    return table


def merge_staged_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: int = DEFAULT_FILE_COUNT,
) -> DataFrame:
    """Upsert staged order updates into a copy of the orders table and return the result.

    For each id, the update with the latest updatetime replaces all existing rows, even newer ones,
    or is inserted. Ties go to the last staged row. Null ids never match. Only buckets with updates
    are rewritten; ``files`` sets the number of files per bucket.
    """
    out = resolve_output_folder(spark, out_dir)
    stage_key = build_stage_key(ORDERS, UPDATE)
    archived = read_table(spark, data_dir, STAGED_LINES)
    restore_staging_area(archived, out / "staging", stage_key, keep_order=True)
    table = KeyedTable(out / "ods_orders", [KEY], Upkeep(rewrite_share=0, files=files))
    table.start_from(read_table(spark, data_dir, "ods_orders"))
    merge_folder(
        Journal(out / "staging", out / "journal", stage_key),
        table,
        ErrorArea(out / "errors"),
    )
    return table.read().drop(RANK)


def merge_by_declared_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each depot table on the single or composite key declared in its envelopes.

    For each key, the insert or update with the latest updatetime replaces all existing rows; ties
    go to the latest commit. Returns every row with its ``|``-delimited key values and its non-null
    fields.
    """
    messages = read_messages(spark, data_dir, DEPOT_MESSAGES)
    existing = {("depot", "stock"): read_table(spark, data_dir, "ods_stock")}
    tables = merge_keyed_tables(
        messages, existing, resolve_output_folder(spark, out_dir)
    )

    def format_table_rows(source: tuple[str, str]) -> DataFrame:
        df, keys = (
            (tables[source].read(), tables[source].keys)
            if source in tables
            else (existing[source], [None])
        )
        key_values = F.array(
            *(F.col("fields")[F.lit(name).cast("string")] for name in keys)
        )
        return df.select(
            columns_to_field_map(df.schema, [RANK]).alias("fields")
        ).select(
            *(F.lit(name).alias(column) for name, column in zip(source, TABLE)),
            F.when(
                F.forall(key_values, F.isnotnull), F.array_join(key_values, "|")
            ).alias("key_text"),
            field(VERSION),
            F.to_json("fields").alias("row_json"),
        )

    return reduce(DataFrame.unionByName, map(format_table_rows, existing | tables))


def preview_staged_merge(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Dry-run the merge of staged updates into the goods table and return the result.

    Updates are read from ``staging_dir`` if given, otherwise from the data folder.
    """
    existing = read_table(spark, data_dir, "ods_goods")
    if staging_dir is not None:
        return preview_folder_merge(
            Location(spark, staging_dir), build_stage_key(GOODS, UPDATE), existing
        )
    updates = _read_staged_updates(spark, data_dir, GOODS, existing.columns)
    return merge.preview_upsert(
        existing, staged.materialize_latest_updates(updates, existing.schema)
    )


def rows_without_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing members with no staged update, which a merge would leave unchanged."""
    updated_keys = materialize(
        _read_staged_updates(spark, data_dir, MEMBERS).select(KEY).distinct()
    )
    return merge.get_unmatched_rows(
        read_table(spark, data_dir, "ods_members"), updated_keys
    )


def pair_rows_with_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join existing orders to their latest staged update and flag stale updates."""
    existing = read_table(spark, data_dir, "ods_orders").select(
        KEY, "order_state", "amount", VERSION
    )
    updates = _read_staged_updates(spark, data_dir, ORDERS, existing.columns)
    latest = staged.materialize_latest_updates(updates, existing.schema)
    old_version = F.col("old")[VERSION]
    new_version = F.col("new")[VERSION]
    return merge.join_old_and_new(existing, latest, "inner").select(
        KEY,
        *(
            F.col(side)[name].alias(f"{side}_{name.removeprefix('order_')}")
            for name in ("order_state", "amount", VERSION)
            for side in ("old", "new")
        ),
        F.coalesce(new_version < old_version, old_version.isNotNull()).alias(
            "is_stale"
        ),
    )


def full_outer_prefer_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join existing members with a newer snapshot, preferring its non-null values."""
    columns = [KEY, "name", "age", "city", "tier"]
    older = read_table(spark, data_dir, "ods_members")
    newer = merge.export_as_text(read_table(spark, data_dir, "member_export"))
    return merge.prefer_newer(older.select(columns), newer.select(columns))


def dedupe_landed_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate a copy of the orders table in which repeated appends left several rows per id.

    Keeps the row with the latest updatetime; ``copies`` is the original row count for its id. All
    rows with a null id are retained.
    """
    table = _get_or_create_copy(
        data_dir, "ods_orders", resolve_output_folder(spark, out_dir)
    )
    return table.write(merge.deduplicate(table.read().drop("copies")))


def apply_changes_with_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply CDC inserts, updates and deletes, in commit order, to a copy of the orders table.

    Changes without an id cannot be applied and are written to a separate table.
    """
    out = resolve_output_folder(spark, out_dir)
    table = _get_or_create_copy(data_dir, "ods_orders", out)
    existing = table.read()
    df = change_rows(
        read_messages(spark, data_dir), [ORDERS], ROW_CHANGE_TYPES, existing.columns
    )
    with cached(df.select(KEY, *COMMIT_ORDER, "change_type", "fields")) as changes:
        VersionedTable(out / "changes_without_id").write(
            changes.filter(F.col(KEY).isNull())
        )
        latest = materialize_latest_changes(
            changes.filter(F.col(KEY).isNotNull()), existing.schema
        )
    return table.write(merge.apply_changes(existing, latest))


def merge_partial_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge staged member updates column by column, preserving the values of omitted fields."""
    table = _get_or_create_copy(
        data_dir, "ods_members", resolve_output_folder(spark, out_dir)
    )
    updates = _read_staged_updates(spark, data_dir, MEMBERS, ALL_FIELDS)
    return table.write(
        merge.apply_partial_updates(
            table.read(), updates, [VERSION, *staged.STAGING_ORDER]
        )
    )


def reprocess_error_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the orders table with the quarantined folders, keeping the latest version per id.

    Malformed lines and rows without an id, including existing rows, are written to the error area.
    """
    out = resolve_output_folder(spark, out_dir)
    table = VersionedTable(out / "ods_orders")
    existing = read_table(spark, data_dir, "ods_orders")
    stage_keys = [
        build_stage_key(ORDERS, change_type) for change_type in ROW_CHANGE_TYPES
    ]
    pending = staged.waiting_lines(read_staged_lines(spark, data_dir), stage_keys)
    lines = staged.parse_lines(pending, existing.columns)

    id_is_null = F.col(KEY).isNull()
    null_id_lines = existing.filter(id_is_null).select(
        F.lit(build_stage_key(ORDERS, staged.STORED)).alias("stage_key"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line_text"),
    )
    invalid_lines = lines.filter(id_is_null).select(
        "stage_key", replace_line_feeds("line_text")
    )
    ErrorArea(out / "errors").keep(
        invalid_lines.unionByName(null_id_lines), table.next_number()
    )

    latest = table.write(
        staged.get_latest_versions(
            existing.filter(~id_is_null), lines.filter(~id_is_null)
        )
    )
    return latest.select(KEY, "origin", VERSION, "file_name", "line_no")


def merge_sharded_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the numbered shards of each source table into one table with a ``shard`` column.

    A shard is a table named like ``points_03``. The latest committed change per shard and id is
    kept, unless it is a delete. ``shard_count`` identifies ids that collide across shards.
    """
    messages = read_messages(spark, data_dir).filter(may_reference_shard())
    merged = merge_shards(
        filter_keyed_changes(with_key_and_version(extract_json_rows(messages)))
    )
    tables = VersionedTable(resolve_output_folder(spark, out_dir) / "logical_tables")
    return tables.write(merged, partition_by=["db_name", "logical_table"]).select(
        *merged.columns
    )


def bootstrap_and_catch_up(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bootstrap a goods table from a snapshot, then apply only the changes committed since.

    ``origin`` indicates whether a row is unchanged from the ``export`` or came from the ``feed``.
    """
    export = read_table(spark, data_dir, "goods_export")
    snapshot = merge.export_as_text(export)
    table = VersionedTable(resolve_output_folder(spark, out_dir) / "goods")
    first_version = table.write(snapshot.withColumn("origin", F.lit("export")))

    cutoff = export.agg(F.min("exported_at")).scalar()
    changes = filter_keyed_changes(
        change_rows(read_messages(spark, data_dir), [GOODS], fields=snapshot.columns)
    )
    latest = materialize_latest_changes(
        changes.filter(from_millis(F.col("commit_ms")) >= cutoff), snapshot.schema
    )
    merged = merge.apply_changes(
        first_version, latest.withColumn("origin", F.lit("feed"))
    )
    return table.write(merged).select(KEY, "name", "price", "stock", VERSION, "origin")
