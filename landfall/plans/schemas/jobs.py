"""Infer, validate and evolve the schemas of a data folder's source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.routing import INSERT, TABLE_PREFIX, UPDATE
from landfall.operators import mirror, schemas, staged, statements
from landfall.operators.envelopes import (
    MESSAGE_ID_COLUMNS,
    ALL_FIELDS,
    CHANGE_ID_COLUMNS,
    TABLE,
    change_rows,
    extract_json_rows,
    with_fields,
)
from landfall.runtime import materialize, resolve_output_folder
from landfall.shop import ORDER_TYPES
from landfall.sinks.tables import VersionedTable
from landfall.sinks.warehouse import DIGEST, Warehouse, destination_digest
from landfall.sources.data_folder import (
    CATALOG,
    MESSAGES,
    read_messages,
    read_staged_lines,
    read_table,
)


def infer_staged_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each staging folder, for creating or reviewing its table."""
    return schemas.infer_fields(
        staged.waiting_lines(read_staged_lines(spark, data_dir))
    )


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find added or missing fields relative to the catalog, and when the drift began.

    Only inserts are checked, because updates may omit fields. ``drift`` is ``added``,
    ``missing``, or ``unknown_table`` if the table is not in the catalog.
    """
    inserts = change_rows(
        read_messages(spark, data_dir), types=[INSERT], fields=ALL_FIELDS
    )
    return schemas.find_drift(
        inserts.filter("is_named"), read_table(spark, data_dir, CATALOG)
    )


def propose_column_types(
    spark: SparkSession, data_dir: str, min_percent: int = 95
) -> DataFrame:
    """Propose a type for each field alongside its declared type, to help update the catalog."""
    inserts = change_rows(
        read_messages(spark, data_dir), types=[INSERT], fields=ALL_FIELDS
    )
    join_keys = [*TABLE, "col_name"]
    declared = read_table(spark, data_dir, CATALOG).select(
        *join_keys, F.col("col_type").alias("declared_type")
    )
    proposed = schemas.propose_types(inserts.filter("is_named"), min_percent)
    return proposed.join(declared, join_keys, "left")


def find_version_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that increase with a table's updates and can order row versions in a merge."""
    messages = read_messages(spark, data_dir)
    updates = change_rows(messages, types=[UPDATE], fields=ALL_FIELDS, with_old=True)
    return schemas.find_version_candidates(updates.filter("is_named"))


def validate_against_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split inserts and updates into accepted and quarantined rows, and return the violations.

    Rows are validated against the catalog's presence, length and type constraints for each column.
    Duplicate messages are dropped first.
    """
    records = read_table(spark, data_dir, MESSAGES).dropDuplicates(
        list(MESSAGE_ID_COLUMNS)
    )
    changes = with_fields(extract_json_rows(records, types=[INSERT, UPDATE]))
    outcome = F.when(F.size("violations") == 0, "accepted").otherwise("quarantined")
    validated = schemas.validate(changes, read_table(spark, data_dir, CATALOG)).select(
        *CHANGE_ID_COLUMNS,
        "stage_key",
        "row_json",
        "violations",
        outcome.alias("outcome"),
    )
    table = VersionedTable(resolve_output_folder(spark, out_dir) / "checked_rows")
    quarantined = table.write(validated, partition_by=["outcome"]).filter(
        "outcome = 'quarantined'"
    )
    return quarantined.select(*CHANGE_ID_COLUMNS, F.inline("violations"))


def cast_orders_to_declared_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the all-string orders table with declared types, saving raw rows that fail to cast.

    Values are not trimmed or rounded: one that cannot be cast exactly becomes null, and its column
    is listed in ``bad_columns``.
    """
    out = resolve_output_folder(spark, out_dir)
    typed = schemas.cast_columns(read_table(spark, data_dir, "ods_orders"), ORDER_TYPES)
    rejects = typed.filter(F.col("bad_columns") != "").select(
        "original.*", "bad_columns"
    )
    VersionedTable(out / "rejected_orders").write(rejects)
    return VersionedTable(out / "typed_orders").write(typed.drop("original"))


def list_schema_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CDC feed's DDL statements, such as ALTER and TRUNCATE, which have no row data."""
    return statements.list_statements(read_messages(spark, data_dir))


def replay_schema_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archive: str = MESSAGES,
) -> DataFrame:
    """Replay the CDC feed's DDL statements on the catalog and on the tables built from its rows.

    Each row change is migrated through the schema changes committed after it, partial updates
    preserve omitted fields, and truncating or dropping a table removes its earlier rows. Writes the
    new catalog and the tables. Returns one row per column, and one per statement that could not be
    applied.
    """
    out = resolve_output_folder(spark, out_dir)
    messages = read_messages(spark, data_dir, archive)
    declared = read_table(spark, data_dir, CATALOG)
    catalog = VersionedTable(out / CATALOG)
    ddl_steps = materialize(
        statements.split_statements(statements.find_statements(messages))
    )
    edits = materialize(statements.group_edits_by_table(ddl_steps, declared))
    updated_catalog = catalog.write(statements.apply_edits_to_catalog(declared, edits))

    events = materialize(mirror.extract_row_events(messages, keep_keyless=True))
    truncates = materialize(
        mirror.get_latest_truncates(mirror.extract_truncates(events))
    )
    changes = statements.apply_edits_to_rows(
        with_fields(mirror.filter_after_truncate(events, truncates)), edits
    )
    merged = statements.merge_partial_changes(changes).withColumnRenamed(
        "committed_at", "_committed_at"
    )
    merged = merged.withColumn(
        "destination", F.concat(F.lit(TABLE_PREFIX), F.concat_ws(".", *TABLE))
    )
    current_rows = materialize(
        merged.select("*", destination_digest()), partition_by=[DIGEST]
    )
    json_rows = current_rows.withColumn("row_json", F.to_json("fields")).drop(
        *TABLE, "fields"
    )
    Warehouse(out / f"warehouse-{catalog.newest()}").append(json_rows)
    return statements.summarize_replay(
        declared, updated_catalog, current_rows, ddl_steps
    )
