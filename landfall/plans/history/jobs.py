"""Build snapshots and change history for the source rows in a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.batch.staged_tables import write_merged_version
from landfall.functions.routing import DELETE, INSERT, UPDATE, build_stage_key
from landfall.functions.times import from_millis
from landfall.operators import history, staged
from landfall.operators.envelopes import (
    ALL_FIELDS,
    COMMIT_ORDER,
    change_rows,
    field,
    deduplicate_messages,
    extract_json_rows,
    filter_keyed_changes,
    with_fields,
)
from landfall.operators.feed_audit import extract_changed_fields
from landfall.operators.merge import KEY, VERSION, export_as_text
from landfall.operators.rhythm import get_date_range
from landfall.runtime import resolve_output_folder
from landfall.shop import GOODS, ORDERS
from landfall.sinks.tables import VersionedTable
from landfall.sources.data_folder import (
    MESSAGES,
    STAGED_LINES,
    read_messages,
    read_staged_lines,
    read_table,
)


def snapshot_per_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the staged goods updates batch by batch, retaining every version for rollback.

    Returns the rows of all versions, labeled by ``batch_no``. A batch with no updates repeats the
    previous version.
    """
    initial_df = read_table(spark, data_dir, "ods_goods")
    lines = staged.waiting_lines(
        read_staged_lines(spark, data_dir), [build_stage_key(GOODS, UPDATE)]
    )
    updates = staged.parse_staged_rows(lines, initial_df.columns).filter(
        F.col(KEY).isNotNull()
    )
    latest_updates = staged.materialize_latest_updates(
        updates, initial_df.schema, per=["batch_no"]
    )

    table = VersionedTable(resolve_output_folder(spark, out_dir) / "goods")
    for batch in staged.list_batch_numbers(read_table(spark, data_dir, STAGED_LINES)):
        batch_updates = latest_updates.filter(F.col("batch_no") == batch).drop(
            "batch_no"
        )
        write_merged_version(table, initial_df, batch_updates, batch)
    versions = table.read_all("batch_no") if table.numbers() else latest_updates
    return versions.select("batch_no", KEY, "price", "stock", VERSION)


def daily_goods_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an end-of-day snapshot of the goods table for each day in the feed.

    Each snapshot applies, in commit order, the changes that had arrived by the end of that day, so
    late-arriving messages never alter earlier snapshots.
    """
    stored = read_table(spark, data_dir, "ods_goods")
    changes = filter_keyed_changes(
        change_rows(read_messages(spark, data_dir), [GOODS], fields=stored.columns)
    )
    first_day, last_day = get_date_range(read_table(spark, data_dir, MESSAGES))
    snapshots = history.build_daily_snapshots(stored, changes, first_day, last_day)
    table = VersionedTable(resolve_output_folder(spark, out_dir) / "goods_snapshots")
    written = table.write(snapshots, partition_by=["snapshot_date"])
    return written.select("snapshot_date", KEY, "price", "stock", VERSION)


def build_order_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each order's state, quantity and amount.

    A version is valid from its commit until the next version or a delete is committed. ``valid_to``
    is null for the current version.
    """
    tracked_columns = ["order_state", "quantity", "amount"]
    changes = filter_keyed_changes(
        change_rows(read_messages(spark, data_dir), [ORDERS], fields=tracked_columns)
    )
    versions = history.build_versions(changes, tracked_columns)
    return VersionedTable(
        resolve_output_folder(spark, out_dir) / "order_history"
    ).write(versions)


def rewind_goods_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hours: int = 48
) -> DataFrame:
    """Restore the goods table to ``hours`` hours before its export by rolling back the changes."""
    export = read_table(spark, data_dir, "goods_export")
    snapshot = export_as_text(export)
    exported_at = export.agg(F.min("exported_at")).scalar()
    messages = read_messages(spark, data_dir)
    committed_at = from_millis(F.col("commit_ms"))
    changes = filter_keyed_changes(
        change_rows(messages, [GOODS], fields=snapshot.columns, with_old=True)
    ).filter(
        (committed_at >= exported_at - F.lit(timedelta(hours=hours)))
        & (committed_at < exported_at)
    )
    table = VersionedTable(resolve_output_folder(spark, out_dir) / "goods_restored")
    restored = table.write(history.roll_back_changes(snapshot, changes))
    return restored.select(KEY, "name", "price", "stock", "undone")


def compact_change_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one net change per source row, so that a new consumer has far less to replay.

    ``net_type`` is DELETE if the last change is a delete, otherwise INSERT if the first change is
    an insert, otherwise UPDATE. Resent messages are deduplicated.
    """
    parsed_rows = with_fields(
        extract_json_rows(deduplicate_messages(read_table(spark, data_dir, MESSAGES)))
    )
    changes = filter_keyed_changes(parsed_rows.select("*", field(KEY), field(VERSION)))
    table = VersionedTable(resolve_output_folder(spark, out_dir) / "compacted_log")
    return table.write(history.compute_net_changes(changes))


def audit_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with the old and new value of each field changed by an update."""
    messages = read_messages(spark, data_dir)
    return extract_changed_fields(
        change_rows(messages, types=[UPDATE], fields=ALL_FIELDS, with_old=True)
    )


def price_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the goods price for each new order as of the order's commit time.

    ``price`` and ``priced_at`` are null if the feed has no earlier version of the goods, or if they
    had been deleted by then. The result is independent of arrival order.
    """
    is_order = F.col("tbl_name") == ORDERS[1]
    goods_version = F.struct(*COMMIT_ORDER, "change_type", field("price"))
    messages = read_messages(spark, data_dir)
    events = (
        filter_keyed_changes(
            change_rows(messages, [ORDERS, GOODS], fields=["goods_id", "price"])
        )
        .filter(
            F.col("commit_ms").isNotNull()
            & (~is_order | (F.col("change_type") == INSERT))
        )
        .groupBy(
            F.when(is_order, F.col(KEY)).alias("order_id"),
            F.when(is_order, field("goods_id")).otherwise(F.col(KEY)).alias("goods_id"),
            "commit_ms",
        )
        .agg(F.max(F.when(~is_order, goods_version)).alias("goods"))
    )
    active_goods = F.when(F.col("goods.change_type") != DELETE, F.col("goods"))
    return history.look_up_as_of(events, "goods_id", "commit_ms", "goods").select(
        "order_id",
        "goods_id",
        from_millis(F.col("commit_ms")).alias("ordered_at"),
        active_goods["price"].alias("price"),
        from_millis(active_goods["commit_ms"]).alias("priced_at"),
    )
