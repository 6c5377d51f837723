"""Load a data directory's messages and staged rows into warehouse tables."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from landfall.batch.journal import Journal
from landfall.batch.landing import STAGE_KEY_COLUMN, Landing
from landfall.batch.staged_area import AreaLanding
from landfall.batch.staged_tables import append_folder
from landfall.batch.text_files import restore_staging_area
from landfall.functions.json_text import parse_fields, drop_null_fields
from landfall.functions.routing import (
    ERROR_DESTINATION,
    INSERT,
    TABLE_PREFIX,
    build_stage_key,
)
from landfall.functions.table_columns import get_source_fields
from landfall.functions.typed_text import from_text
from landfall.location import Location
from landfall.operators import staged
from landfall.operators.envelopes import field, extract_json_rows, with_key_and_version
from landfall.operators.merge import KEY, USUAL_IDENTITY, VERSION, Identity
from landfall.operators.offsets import filter_from_position
from landfall.operators.rejects import UNREADABLE
from landfall.operators.table_audit import count_discrepancies, profile
from landfall.runtime import materialize, resolve_output_folder, run_concurrently
from landfall.shop import MERGED_TABLES, ORDERS, STORED_TABLES
from landfall.sinks.catalog import (
    DEFAULT_FORMAT,
    append_batch,
    to_catalog_name,
    create_table,
    create_database_at,
)
from landfall.sinks.error_area import ErrorArea
from landfall.sinks.folded import RANK
from landfall.sinks.tables import (
    BATCH,
    DEFAULT_FILE_COUNT,
    BatchTable,
    assign_batch_number,
)
from landfall.sinks.warehouse import (
    DIGEST,
    Warehouse,
    destination_digest,
    columns_to_field_map,
)
from landfall.sources.data_folder import (
    DEPOT_MESSAGES,
    LEDGER,
    MESSAGES,
    STAGED_LINES,
    read_messages,
    read_staged_lines,
    read_table,
    repartition_for_parsing,
    stream_messages,
)
from landfall.sources.staging_area import read_staging_area
from landfall.streaming.landing import StreamLanding
from landfall.streaming.merging import SourceTable, StreamMerger
from landfall.streaming.runner import CHECKPOINT, DRAIN_TRIGGER, Pace
from landfall.streaming.staging import stage_stream
from landfall.streaming.takeover import LegacyJobMigration

_NULL_RECORD_TYPE = "struct<msg_partition:int,msg_offset:bigint>"


def land_change_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: Sequence[str] | None = None,
    prefix: str = TABLE_PREFIX,
    trigger: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Run the main ingestion job on the archive and return the destination of every change row.

    Inserts are appended to their tables, everything else goes to the error area, and each batch's
    offsets are recorded in a ledger.
    """
    landing = StreamLanding.below(resolve_output_folder(spark, out_dir), prefix)
    landing.run(stream_messages(spark, data_dir, topics), trigger)
    return landing.read_rows()


def land_change_stream_with_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Upsert the stream into copies of the orders, goods and members tables and return their rows.

    For each id, the insert or update with the latest updatetime replaces all stored rows, with ties
    broken by last arrival. Rows that came from the feed include their partition and offset.
    """
    identities = dict.fromkeys(STORED_TABLES, USUAL_IDENTITY)
    job = StreamMerger(resolve_output_folder(spark, out_dir), identities)

    def initialize_table(source: SourceTable) -> None:
        job.merged.start_from(
            job.name_of(source), read_table(spark, data_dir, STORED_TABLES[source])
        )

    def read_merged_rows(source: SourceTable) -> DataFrame:
        df = job.table(source).read()
        rank = (
            F.col(RANK) if RANK in df.columns else F.lit(None).cast(_NULL_RECORD_TYPE)
        )
        position_columns = [
            rank[name].alias(name) for name in ("msg_partition", "msg_offset")
        ]
        return df.select(
            F.lit(source[1]).alias("tbl_name"),
            KEY,
            "createtime",
            VERSION,
            *position_columns,
        )

    run_concurrently(spark, initialize_table, identities)
    job.run(stream_messages(spark, data_dir), trigger)
    return reduce(DataFrame.unionByName, map(read_merged_rows, identities))


def land_and_merge_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    merged_tables: Mapping[SourceTable, Identity] = MERGED_TABLES,
    table_format: str = DEFAULT_FORMAT,
    trigger: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Load the whole feed into catalog tables in one pass, upserting or appending per table.

    The stored tables are first copied into the catalog, and results are published under the same
    names. In ``merged_tables``, the insert or update with the highest version replaces all rows for
    its key; other tables are append-only. Returns every row in the tables and the error area, with
    its version and non-null fields.
    """
    output_root = resolve_output_folder(spark, out_dir)
    catalog = _IsolatedCatalog(output_root, table_format)
    prefix, publish = catalog.prefix, catalog.append
    job = StreamMerger(
        output_root,
        merged_tables,
        prefix,
        register=True,
        append_others=True,
        publish=publish,
    )

    def initialize_table(source: SourceTable) -> None:
        name = job.name_of(source)
        stored = read_table(spark, data_dir, STORED_TABLES[source])
        catalog.create(stored, name)
        if source in merged_tables:
            job.merged.take_over(name)
        else:
            job.landing.warehouse.declare(name, stored.columns)

    run_concurrently(spark, initialize_table, STORED_TABLES)
    job.run(stream_messages(spark, data_dir), trigger)

    result_df = _read_landed_rows(job.landing)
    version = F.col("fields")[VERSION]
    for source, identity in merged_tables.items():
        if job.table(source).numbers():
            fields = columns_to_field_map(job.table(source).version().schema, [RANK])
            merged_df = _read_catalog_rows(spark, job.name_of(source), prefix, fields)
            result_df = result_df.unionByName(merged_df, allowMissingColumns=True)
        is_table_row = F.col("destination") == TABLE_PREFIX + ".".join(source)
        is_table_error = F.col("stage_key").startswith(build_stage_key(source, ""))
        version_field = F.col("fields")[identity.version]
        version = F.when(is_table_row | is_table_error, version_field).otherwise(
            version
        )
    return result_df.select(
        "destination",
        field(KEY),
        version.alias("row_version"),
        F.to_json("fields").alias("row_json"),
    )


def take_over_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Migrate from stopped legacy jobs: load their staged files, then resume from their offsets.

    Inserts are appended to catalog copies of the stored tables, or to new tables, and the ledger
    continues in the catalog as ``offset_ledger``. Returns every row in the tables and the error
    area. Reruns are idempotent.
    """
    output_root = resolve_output_folder(spark, out_dir)
    catalog = _IsolatedCatalog(output_root)
    prefix = catalog.prefix
    job = StreamLanding.below(output_root, prefix, catalog.append)

    def initialize_table(source: SourceTable) -> None:
        name = prefix + ".".join(source)
        stored = read_table(spark, data_dir, STORED_TABLES[source])
        catalog.create(stored, name)
        job.landing.warehouse.declare(name, stored.columns)

    def unescape_slashes(name: Column) -> Column:
        return F.replace(name, F.lit("%2F"), F.lit("/"))

    run_concurrently(spark, initialize_table, STORED_TABLES)
    restore_staging_area(
        read_table(spark, data_dir, STAGED_LINES), output_root / "area"
    )
    journal = Journal(output_root / "area", output_root / "journal")
    ledger_name = f"{prefix}.offset_ledger"
    create_database_at(ledger_name, catalog.root)
    LegacyJobMigration(job, journal, ledger_name, unescape_slashes).run(
        read_table(spark, data_dir, LEDGER),
        lambda position: filter_from_position(
            stream_messages(spark, data_dir), position
        ),
        trigger,
    )
    return _read_landed_rows(job.landing).select(
        "destination", field(KEY), field(VERSION)
    )


def verify_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a crashing job's output against its archived topic, per staging key.

    Counts rows that are lost, duplicated or unknown (not in the archive). A modified row counts as
    both lost and unknown, and a lost row never cancels out a duplicate of another.
    """
    sent = extract_json_rows(read_messages(spark, data_dir, DEPOT_MESSAGES))
    return count_discrepancies(
        sent, repartition_for_parsing(read_table(spark, data_dir, "depot_landed"))
    )


@dataclass(frozen=True)
class _IsolatedCatalog:
    """Databases scoped to and stored in one output directory, so copies never overwrite a table."""

    out: Location
    table_format: str = DEFAULT_FORMAT

    @property
    def prefix(self) -> str:
        return f"{TABLE_PREFIX}{hashlib.sha256(self.out.qualified_path.encode()).hexdigest()[:10]}_"

    @property
    def root(self) -> Location:
        return self.out / "catalog"

    def create(self, df: DataFrame, name: str) -> None:
        create_database_at(name, self.root)
        create_table(df, name, self.table_format)

    def append(
        self, table: BatchTable, name: str, batch: int, partition_by: Sequence[str]
    ) -> None:
        create_database_at(name, self.root)
        append_batch(table, name, batch, partition_by, self.table_format)


def _read_catalog_rows(
    spark: SparkSession, name: str, prefix: str, fields: Column
) -> DataFrame:
    destination = F.lit(TABLE_PREFIX + name.removeprefix(prefix)).alias("destination")
    spark.catalog.refreshTable(to_catalog_name(name))
    return spark.table(to_catalog_name(name)).select(
        destination, fields.alias("fields")
    )


def _read_landed_rows(landing: Landing) -> DataFrame:
    """Read the appended catalog tables and error lines, excluding the stream's parse error reports."""
    is_error_report = (F.col("stage_key") == UNREADABLE) & (F.col("batch_no") > 0)
    result_df = (
        landing.errors.read()
        .filter(~is_error_report)
        .select(
            F.lit(ERROR_DESTINATION).alias("destination"),
            "stage_key",
            drop_null_fields(parse_fields(F.col("line_text"))).alias("fields"),
        )
    )
    for name in landing.warehouse.names():
        table = landing.warehouse.table(name)
        fields = columns_to_field_map(table.schema(table.newest()), [STAGE_KEY_COLUMN])
        appended_df = _read_catalog_rows(
            result_df.sparkSession, name, landing.prefix, fields
        )
        result_df = result_df.unionByName(appended_df, allowMissingColumns=True)
    return result_df


def stage_change_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Stage streamed change rows as JSON lines, one directory per staging key, and read them back."""
    output_root = resolve_output_folder(spark, out_dir)
    stage_stream(
        stream_messages(spark, data_dir),
        output_root / "staging",
        output_root / CHECKPOINT,
        trigger,
    )
    lines = read_staging_area(output_root / "staging").withColumnRenamed(
        "line_text", "row_json"
    )
    return with_key_and_version(lines).select("stage_key", KEY, VERSION, "row_json")


def land_staged_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefix: str = TABLE_PREFIX,
) -> DataFrame:
    """Restore the staging area's files, load them into an empty warehouse and summarize the load.

    Returns line and distinct id counts per directory and destination. Only rows in an INSERT
    directory with an unambiguous database and table are loaded; everything else goes to ``error``.
    """
    output_root = resolve_output_folder(spark, out_dir)
    restore_staging_area(
        read_table(spark, data_dir, STAGED_LINES), output_root / "area"
    )
    journal = Journal(output_root / "area", output_root / "journal")
    return AreaLanding(journal, Landing.below(output_root, prefix)).run_pass()


def append_staged_inserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_count: int = DEFAULT_FILE_COUNT,
) -> DataFrame:
    """Append staged order inserts to a copy of the orders table and return the table.

    Fields map to columns by name, with no casting or deduplication. For this job and the append jobs
    below, rerunning with previously loaded input is a no-op, and any other input is appended in full.
    """
    output_root = resolve_output_folder(spark, out_dir)
    stage_key = build_stage_key(ORDERS, INSERT)
    archived_lines = read_table(spark, data_dir, STAGED_LINES)
    table = BatchTable(output_root / "orders")
    batch = restore_staging_area(archived_lines, output_root / "staging", stage_key)
    table.append(read_table(spark, data_dir, "ods_orders"), batch=0)
    staging_dir = output_root / "staging" / f"{BATCH}={batch}"
    append_folder(
        staging_dir,
        stage_key,
        table,
        ErrorArea(output_root / "errors"),
        batch,
        file_count,
    )
    return table.read()


def append_with_new_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the feed's new orders to a copy of the orders table, with schema evolution.

    Returns one row per column of the evolved schema, with counts of its values.
    """
    stored = read_table(spark, data_dir, "ods_orders")
    warehouse = Warehouse(resolve_output_folder(spark, out_dir))
    warehouse.table("orders").append(stored, batch=0)
    inserts = extract_json_rows(read_messages(spark, data_dir), [ORDERS], [INSERT])
    routed_df = materialize(inserts.select("row_json")).withColumn(
        "destination", F.lit("orders")
    )
    batch = assign_batch_number(
        read_table(spark, data_dir, MESSAGES), warehouse.folder / "_deliveries"
    )
    warehouse.append(routed_df, batch)
    return profile({"orders": warehouse.table("orders").read()}).select(
        "col_name",
        (~F.col("col_name").isin(get_source_fields(stored.schema))).alias("is_new"),
        "row_count",
        (F.col("row_count") - F.col("null_count")).alias("filled_count"),
        "distinct_count",
    )


def append_partitioned_by_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each INSERT directory to a table partitioned by creation date and return daily counts.

    Rows without a valid ``createtime`` go to the ``unknown`` partition.
    """
    lines = staged.filter_by_change_type(
        staged.waiting_lines(read_staged_lines(spark, data_dir)), INSERT
    )
    created_at = from_text(F.col("fields")["createtime"], TimestampNTZType())
    routed_df = staged.parse_staged_rows(lines, ["createtime"]).select(
        F.col("stage_key").alias("destination"),
        F.col("line_text").alias("row_json"),
        F.coalesce(created_at.cast("date").cast("string"), F.lit("unknown")).alias(
            "partition_date"
        ),
    )
    warehouse = Warehouse(resolve_output_folder(spark, out_dir))
    batch = assign_batch_number(lines, warehouse.folder / "_deliveries")
    routed_df = materialize(routed_df.select("*", destination_digest()), [DIGEST])
    warehouse.append(routed_df, batch, partition_by=["partition_date"])
    return (
        warehouse.read_fields([KEY], ["partition_date"])
        .groupBy(F.col("destination").alias("stage_key"), "partition_date")
        .agg(F.count("*").alias("row_count"), F.count_distinct(KEY).alias("id_count"))
    )
