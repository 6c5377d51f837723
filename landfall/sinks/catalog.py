"""Publish ingested data to the session catalog, such as a Hive metastore, for querying by name.

Registering creates an external table over the output folder without copying data. Appending copies
the rows into a catalog table of any format, which may already contain data from other jobs. A
merged table is exposed as a merge-on-read view that applies its pending changes.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from landfall.functions.columns import quoted
from landfall.functions.positions import CURRENT, HISTORY
from landfall.location import Location
from landfall.sinks.folded import BUCKET, PART, RANK, KeyedTable, VersionManifest
from landfall.sinks.ledger import ENTRY_SCHEMA, OffsetLedger
from landfall.sinks.tables import BATCH, BatchTable, VersionedTable

# Takes a table, its name, the batch just written and the partition columns within a batch.
Publisher = Callable[[BatchTable, str, int, Sequence[str]], None]

DEFAULT_FORMAT = "parquet"
PRE_MERGE_SUFFIX = "__before_merge"

_FOLDER_PROPERTY = "landfall.folder"
_MAX_NAME_CHARS = 100


def to_catalog_name(name: str) -> str:
    """Sanitize ``database.table`` for the metastore: lowercase letters, digits and underscores.

    Any modified part is suffixed with a short hash of the original to avoid name collisions.
    """

    def sanitize(part: str) -> str:
        sanitized = re.sub(r"[^a-z0-9_]", "_", part.lower())[:_MAX_NAME_CHARS]
        if not part or sanitized != part:
            sanitized += "_" + hashlib.sha256(part.encode()).hexdigest()[:8]
        return quoted(sanitized)

    return ".".join(map(sanitize, name.split(".", 1)))


def create_database_at(name: str, root: Location) -> None:
    """Create the database for ``database.table`` under ``root`` if it does not exist."""
    database = to_catalog_name(name).partition(".")[0]
    location = _sql_literal((root / database.strip("`")).qualified_path)
    root.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")


def create_table(
    df: DataFrame,
    name: str,
    table_format: str = DEFAULT_FORMAT,
    partition_by: Sequence[str] = (),
) -> None:
    """Save a DataFrame as a catalog table (parquet, orc, hive, etc.) unless the table exists."""
    spark = df.sparkSession
    identifier = to_catalog_name(name)
    if not spark.catalog.tableExists(identifier):
        _create_database(spark, identifier)
        df.write.format(table_format).partitionBy(*partition_by).saveAsTable(identifier)


def register_batch(
    table: BatchTable, name: str, batch: int, partition_by: Sequence[str] = ()
) -> None:
    """Register a batch as a partition of an external table, creating the table on first use."""
    spark = table.folder.spark
    identifier = to_catalog_name(name)
    schema = table.schema(batch).add(BATCH, LongType())
    _register_external_table(
        identifier, schema, table.folder, table.folder, [BATCH, *partition_by]
    )
    if partition_by:
        spark.catalog.recoverPartitions(identifier)
    else:
        spark.sql(
            f"ALTER TABLE {identifier} ADD IF NOT EXISTS PARTITION ({BATCH} = '{batch}')"
        )
    spark.catalog.refreshTable(identifier)


def register_version(
    table: VersionedTable, name: str, version: int | None = None
) -> None:
    """Point an external table at the latest version, or at an earlier one to roll back."""
    version = table.newest() if version is None else version
    spark = table.folder.spark
    location = table.part(version)
    identifier = to_catalog_name(name)
    _register_external_table(identifier, table.schema(version), table.folder, location)
    spark.sql(
        f"ALTER TABLE {identifier} SET LOCATION {_sql_literal(location.qualified_path)}"
    )
    spark.catalog.refreshTable(identifier)


def register_merged(
    table: KeyedTable, name: str, take_name: bool = False, batch: int | None = None
) -> None:
    """Register a view of a merged table at its latest version or as of ``batch``.

    Replacing the view switches all readers atomically. If another table already uses the name,
    ``take_name`` renames it with a ``__before_merge`` suffix, preserving its rows; otherwise an
    error is raised.
    """
    spark = table.folder.spark
    version = table.version(batch)
    identifier = to_catalog_name(name)
    parts_table = to_catalog_name(f"{name}__parts")
    schema = version.schema.add(PART, StringType()).add(BUCKET, IntegerType())
    _register_external_table(
        parts_table, schema, table.folder, table.parts, [PART, BUCKET]
    )
    if partitions := version.base_parts(version.buckets) + version.change_parts():
        specs = (
            f"PARTITION ({PART} = '{part}', {BUCKET} = '{bucket}')"
            for part, bucket in partitions
        )
        spark.sql(f"ALTER TABLE {parts_table} ADD IF NOT EXISTS {' '.join(specs)}")
    spark.catalog.refreshTable(parts_table)
    if (
        take_name
        and spark.catalog.tableExists(identifier)
        and not _is_owned_by_folder(identifier, table.folder)
    ):
        spark.sql(
            f"ALTER TABLE {identifier} RENAME TO {to_catalog_name(name + PRE_MERGE_SUFFIX)}"
        )
    _create_or_alter_view(
        identifier,
        table.folder,
        _build_merged_view_sql(parts_table, version, table.keys),
    )


def register_ledger(
    ledger: OffsetLedger, prior_ledger: VersionedTable, name: str
) -> None:
    """Register a view of earlier jobs' entries in ``prior_ledger`` followed by this ledger's."""
    spark = ledger.folder.spark
    ledger_table = to_catalog_name(f"{name}__own")
    prior_table = f"{name}__former"
    register_version(prior_ledger, prior_table)
    _register_external_table(
        ledger_table,
        StructType.fromDDL(ENTRY_SCHEMA),
        ledger.folder,
        ledger.folder,
        file_format="json",
    )
    spark.catalog.refreshTable(ledger_table)
    offset_columns = "job_name, start_offset, end_offset"
    prior_table = to_catalog_name(prior_table)
    statement = f"""
        SELECT entry_id, {offset_columns}, {HISTORY} AS status, logged_at FROM {prior_table}
        UNION ALL
        SELECT entry_id + (SELECT coalesce(max(entry_id) + 1, 0) FROM {prior_table}), {offset_columns},
               if(entry_id = (SELECT max(entry_id) FROM {ledger_table}), {CURRENT}, {HISTORY}), logged_at
        FROM {ledger_table}
    """
    _create_or_alter_view(to_catalog_name(name), ledger.folder, statement)


def append_batch(
    table: BatchTable,
    name: str,
    batch: int,
    partition_by: Sequence[str] = (),
    table_format: str = DEFAULT_FORMAT,
) -> None:
    """Append a batch to a catalog table, creating the table or adding missing columns as needed.

    Columns are matched by name, and strings are converted to the target column type. Every row
    includes its batch number, so retries are idempotent and insert only the missing rows.
    """
    spark = table.folder.spark
    identifier = to_catalog_name(name)
    batch_df = table.read([batch], with_batch=True)
    create_table(batch_df.limit(0), name, table_format, partition_by)
    _add_columns(spark, identifier, batch_df.schema)

    existing = spark.table(identifier)
    batch_df = batch_df.select(
        *(_fill_column(column, batch_df) for column in existing.schema)
    )
    start_marker = table.folder / f"_copying-{batch}"
    if start_marker.exists():
        batch_df = batch_df.exceptAll(existing.filter(F.col(BATCH) == batch))
    start_marker.write_once(identifier)
    batch_df.write.insertInto(identifier)


def _build_merged_view_sql(
    parts_table: str, version: VersionManifest, keys: Sequence[str]
) -> str:
    """Build the SQL equivalent of :meth:`KeyedTable.read`, ranking only rows whose key has changes."""

    def build_partition_query(partitions: Sequence[tuple[str, int]]) -> str:
        buckets = defaultdict(list)
        for part, bucket in partitions:
            buckets[part].append(str(bucket))
        predicates = (
            f"{PART} = '{name}' AND {BUCKET} IN ({', '.join(buckets[name])})"
            for name in buckets
        )
        return f"SELECT * FROM {parts_table} WHERE {' OR '.join(predicates) or 'false'}"

    columns = ", ".join(quoted(name) for name in version.schema.names if name != RANK)
    base_query = build_partition_query(version.base_parts(version.buckets))
    if not version.changes:
        return f"SELECT {columns} FROM ({base_query})"
    keys = [quoted(key) for key in keys]
    join_condition = " AND ".join(f"stored.{key} = changes.{key}" for key in keys)
    null_key_group = (
        f"if({' OR '.join(f'{key} IS NULL' for key in keys)}, {RANK}, NULL)"
    )
    return f"""
        WITH stored AS ({base_query}), changes AS ({build_partition_query(version.change_parts())})
        SELECT {columns} FROM stored ANTI JOIN changes ON {join_condition}
        UNION ALL
        SELECT winner.* FROM (
            SELECT max_by(struct({columns}), {RANK}) AS winner
            FROM (SELECT * FROM stored SEMI JOIN changes ON {join_condition} UNION ALL TABLE changes)
            GROUP BY {", ".join(keys)}, {null_key_group}
        )
    """


def _fill_column(column: StructField, df: DataFrame) -> Column:
    has_column = column.name.lower() in map(str.lower, df.columns)
    raw_value = F.col(quoted(column.name)) if has_column else F.lit(None).cast("string")
    if isinstance(column.dataType, AtomicType):
        return raw_value.try_cast(column.dataType).alias(column.name)
    return F.from_json(raw_value, column.dataType).alias(column.name)


def _register_external_table(
    identifier: str,
    schema: StructType,
    folder: Location,
    location: Location,
    partition_columns: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Create a folder's external table or add missing columns. Raise on a table name conflict."""
    spark = folder.spark
    _create_database(spark, identifier)
    _check_ownership(identifier, folder)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_columns))})"
        if partition_columns
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {identifier} ({_to_nullable_ddl(schema)}) USING {file_format} "
        f"{partition_clause} LOCATION {_sql_literal(location.qualified_path)} {_ownership_clause(folder)}"
    )
    _add_columns(spark, identifier, schema)


def _create_or_alter_view(identifier: str, folder: Location, statement: str) -> None:
    _check_ownership(identifier, folder)
    if folder.spark.catalog.tableExists(identifier):
        folder.spark.sql(f"ALTER VIEW {identifier} AS {statement}")
    else:
        folder.spark.sql(
            f"CREATE VIEW {identifier} {_ownership_clause(folder)} AS {statement}"
        )


def _ownership_clause(folder: Location) -> str:
    return (
        f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {_sql_literal(folder.qualified_path)})"
    )


def _is_owned_by_folder(identifier: str, folder: Location) -> bool:
    property_row = folder.spark.sql(
        f"SHOW TBLPROPERTIES {identifier} ('{_FOLDER_PROPERTY}')"
    ).first()
    return property_row.value == folder.qualified_path


def _check_ownership(identifier: str, folder: Location) -> None:
    if folder.spark.catalog.tableExists(identifier) and not _is_owned_by_folder(
        identifier, folder
    ):
        raise ValueError(f"the catalog already has a table {identifier} for other data")


def _create_database(spark: SparkSession, identifier: str) -> None:
    if "." in identifier:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier.partition('.')[0]}")


def _add_columns(spark: SparkSession, identifier: str, schema: StructType) -> None:
    spark.catalog.refreshTable(identifier)
    existing = {name.lower() for name in spark.table(identifier).columns}
    new_columns = StructType(
        [column for column in schema if column.name.lower() not in existing]
    )
    if new_columns:
        spark.sql(
            f"ALTER TABLE {identifier} ADD COLUMNS ({_to_nullable_ddl(new_columns)})"
        )


def _to_nullable_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
