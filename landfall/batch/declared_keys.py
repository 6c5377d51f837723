"""Merge archived messages on their declared primary keys, without a configured table list."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.location import Location
from landfall.operators.declared_keys import build_keyed_lines, get_latest_declared_keys
from landfall.operators.envelopes import COMMIT_ORDER, TABLE
from landfall.operators.merge import MERGE_KEY
from landfall.runtime import cached, collect_metadata, materialize, temporary_tables
from landfall.sinks.error_area import ErrorArea
from landfall.sinks.folded import RANK, KeyedTable
from landfall.sinks.merged_tables import MergedTables
from landfall.sinks.tables import assign_batch_number


def merge_keyed_tables(
    messages: DataFrame,
    initial_snapshots: Mapping[tuple[str, str], DataFrame],
    out: Location,
) -> dict[tuple[str, str], KeyedTable]:
    """Merge inserts and updates into one target per source table and return the non-empty targets.

    ``initial_snapshots`` optionally seeds tables with rows. Deletes, rows with incomplete keys and
    malformed records go to the error area. Replaying the same messages is idempotent. New messages
    are merged incrementally, but changing a table's declared key is rejected.
    """
    # Escape dots in names so that (a.b, c) and (a, b.c) map to different tables.
    escaped_names = (F.regexp_replace(name, "[.~]", "~$0") for name in TABLE)
    destination = F.concat_ws(".", *escaped_names)
    batch = assign_batch_number(messages, out / "deliveries")
    has_merge_key = F.col(MERGE_KEY).isNotNull()
    with temporary_tables(out.spark):
        keys_df = materialize(
            get_latest_declared_keys(messages).withColumn("destination", destination)
        )
        keys_by_source = {
            (row.db_name, row.tbl_name): row
            for row in collect_metadata(keys_df, "tables")
        }
        merged_tables = MergedTables(
            out / "merged",
            {row.destination: row.key_fields for row in keys_by_source.values()},
        )
        for source in initial_snapshots.keys() & keys_by_source.keys():
            merged_tables.start_from(
                keys_by_source[source].destination, initial_snapshots[source]
            )
        with cached(build_keyed_lines(messages, keys_df)) as lines:
            ErrorArea(out / "errors").keep(lines.filter(~has_merge_key), batch)
            rank = F.struct("version", *COMMIT_ORDER).alias(RANK)
            row_json = F.col("line_text").alias("row_json")
            merged_tables.merge(
                lines.filter(has_merge_key).select(
                    "destination", MERGE_KEY, rank, row_json
                ),
                batch,
            )
    tables = {
        source: merged_tables.tables[row.destination]
        for source, row in keys_by_source.items()
    }
    return {source: table for source, table in tables.items() if table.numbers()}
