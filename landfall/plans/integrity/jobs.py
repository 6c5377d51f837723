"""Detect and repair missing, stale and orphaned data in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.routing import DELETE, INSERT, UPDATE
from landfall.operators import feed_audit, graphs, table_audit
from landfall.operators.envelopes import (
    TABLE,
    change_rows,
    decode,
    deduplicate_messages,
    filter_keyed_changes,
)
from landfall.operators.merge import KEY, export_as_text, get_unmatched_rows
from landfall.runtime import checkpoint, resolve_output_folder
from landfall.shop import MEMBERS
from landfall.sinks.tables import VersionedTable
from landfall.sinks.text import write_lines
from landfall.sources.data_folder import MESSAGES, read_messages, read_table


def profile_landed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the warehouse tables to spot misaligned, empty or duplicated data."""
    table_names = ["ods_orders", "ods_goods", "ods_members"]
    return table_audit.profile(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def find_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member and goods ids that are referenced by orders but missing from the warehouse."""
    referenced_tables = {
        "member_id": read_table(spark, data_dir, "ods_members"),
        "goods_id": read_table(spark, data_dir, "ods_goods"),
    }
    dangling_refs = table_audit.find_dangling_references(
        read_table(spark, data_dir, "ods_orders"), referenced_tables
    )
    return dangling_refs.withColumnRenamed("id_count", "order_count")


def reconcile_with_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored orders against the source export by id.

    Returns only the ids with a ``finding``: ``missing``, ``extra``, ``different`` or ``repeated``.
    """
    export = export_as_text(read_table(spark, data_dir, "order_export"))
    return table_audit.reconcile(read_table(spark, data_dir, "ods_orders"), export)


def diff_snapshots_to_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the CDC messages that would sync the stored members with their export, as JSON lines."""
    stored = read_table(spark, data_dir, "ods_members")
    export = export_as_text(read_table(spark, data_dir, "member_export"))
    messages = checkpoint(table_audit.derive_change_messages(stored, export, *MEMBERS))
    write_lines(
        messages.select("message_json"),
        resolve_output_folder(spark, out_dir) / "messages",
    )
    return messages


def find_out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that arrived after a newer version and could wrongly overwrite it in a merge."""
    changes = filter_keyed_changes(change_rows(read_messages(spark, data_dir)))
    return feed_audit.find_out_of_order(
        changes.filter(F.col("change_type").isin(INSERT, UPDATE))
    )


def find_broken_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes inconsistent with the row's previous change, which suggests lost messages.

    The ``finding`` is ``double_insert``, ``after_delete`` or ``lost_update``. Resent messages are
    deduplicated.
    """
    messages = deduplicate_messages(read_table(spark, data_dir, MESSAGES))
    return feed_audit.find_broken_chains(
        filter_keyed_changes(change_rows(messages, with_old=True))
    )


def list_rows_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows to refetch from the source because their latest message cannot be parsed.

    A record key identifies only the first row, so a lost message may have contained others. Records
    whose key identifies no row are listed with null identifiers.
    """
    return feed_audit.find_lost_changes(decode(read_messages(spark, data_dir)))


def resolve_changed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each changed primary key to its final id, or null if the changes form a cycle."""
    updates = change_rows(read_messages(spark, data_dir), types=[UPDATE], with_old=True)
    edges = feed_audit.find_id_changes(updates).select(
        F.struct(*TABLE, F.col("former_id").alias(KEY)).alias("node"),
        F.struct(*TABLE, KEY).alias("target"),
    )
    return graphs.resolve_chains(edges).select(
        "node.db_name",
        "node.tbl_name",
        F.col("node")[KEY].alias("former_id"),
        F.col("target")[KEY].alias("final_id"),
        F.col("hops").alias("hop_count"),
    )


def cascade_member_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cascade member deletes to sub-accounts, which the source deletes without logging a change.

    Writes the members table without the deleted members and sub-accounts, and returns their ids.
    """
    output_root = resolve_output_folder(spark, out_dir)
    members = read_table(spark, data_dir, "ods_members")
    deletes = change_rows(read_messages(spark, data_dir), [MEMBERS], [DELETE])
    removed_ids = VersionedTable(output_root / "removed_members").write(
        graphs.find_descendants(deletes, members)
    )
    VersionedTable(output_root / "ods_members").write(
        get_unmatched_rows(members, removed_ids)
    )
    return removed_ids
