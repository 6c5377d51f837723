"""Load the staged lines of one folder or batch into a single table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.batch.journal import Journal
from landfall.functions.table_columns import project_fields, get_source_fields
from landfall.location import Location
from landfall.operators.merge import (
    KEY,
    MERGE_KEY,
    USUAL_IDENTITY,
    VERSION,
    Identity,
    preview_upsert,
    upsert,
    with_merge_key,
)
from landfall.operators.staged import (
    is_json_object_line,
    materialize_latest_updates,
    parse_staged_rows,
)
from landfall.runtime import temporary_tables
from landfall.sinks.error_area import ErrorArea
from landfall.sinks.folded import RANK, KeyedTable
from landfall.sinks.tables import (
    DEFAULT_FILE_COUNT,
    BatchTable,
    VersionedTable,
    bind_batch_numbering,
    repartition_for_write,
)
from landfall.sources.staging_area import read_staging_area


def append_folder(
    area: Location,
    stage_key: str,
    table: BatchTable,
    errors: ErrorArea,
    batch: int,
    files: int | None = DEFAULT_FILE_COUNT,
) -> None:
    """Append a folder's rows to an existing table as ``files`` files, matching columns by name.

    Fields not in the table schema are ignored. Lines that aren't JSON objects go to the error area.
    """
    lines = read_staging_area(area, stage_key)
    errors.keep(lines.filter(~is_json_object_line()), batch, may_have_marks=True)
    schema = table.schema(table.newest())
    parsed_df = parse_staged_rows(lines, get_source_fields(schema)).select(
        *project_fields(schema)
    )
    table.append(repartition_for_write(parsed_df, files), batch)


def merge_folder(
    journal: Journal, table: KeyedTable, errors: ErrorArea, version_field: str = VERSION
) -> None:
    """Upsert the latest row per key from the files not claimed by an earlier pass.

    Readers see the previous table version until the new one is committed. Lines that aren't JSON
    objects go to the error area.
    """
    bind_batch_numbering([table.folder, errors.folder], journal.folder)
    pass_no = journal.current_pass()
    identity = Identity(tuple(table.keys), version_field)
    lines = journal.claim(pass_no)
    errors.keep(lines.filter(~is_json_object_line()), pass_no, may_have_marks=True)
    schema = StructType(
        [field for field in table.version().schema if field.name != RANK]
    )
    with temporary_tables(table.folder.spark):
        table.merge(
            _get_latest_records(lines, schema, identity).withColumn(
                RANK, F.lit(pass_no)
            ),
            pass_no,
        )
    journal.finish(pass_no)


def preview_folder_merge(
    area: Location,
    stage_key: str,
    target_df: DataFrame,
    identity: Identity = USUAL_IDENTITY,
) -> DataFrame:
    """Return the rows that :func:`merge_folder` would write, each with its ``outcome``."""
    updates_df = _get_latest_records(
        read_staging_area(area, stage_key), target_df.schema, identity
    )
    keyed_dfs = (with_merge_key(df, identity.keys) for df in (target_df, updates_df))
    return preview_upsert(*keyed_dfs, MERGE_KEY).drop(MERGE_KEY)


def _get_latest_records(
    lines: DataFrame, schema: StructType, identity: Identity
) -> DataFrame:
    parsed_df = parse_staged_rows(
        lines, [*identity.keys, identity.version, *get_source_fields(schema)]
    )
    return materialize_latest_updates(parsed_df, schema, identity=identity)


def write_merged_version(
    table: VersionedTable, initial_df: DataFrame, updates_df: DataFrame, batch: int
) -> None:
    """Write a batch's version by upserting into the previous version, or ``initial_df`` if none."""
    earlier_versions = [version for version in table.numbers() if version < batch]
    previous_df = table.read(earlier_versions[-1]) if earlier_versions else initial_df
    table.write(upsert(previous_df, updates_df), batch)


def land_batch(
    lines: DataFrame, batch: int, table: BatchTable, error_table: BatchTable
) -> None:
    """Load one batch's staged rows from all folders, writing malformed lines to ``error_table``.

    Reloading a batch is idempotent.
    """
    batch_df = lines.filter(F.col("batch_no") == batch).select(
        "stage_key", "file_name", "line_no", "line_text"
    )
    error_table.append(batch_df.filter(~is_json_object_line()), batch)
    table.append(parse_staged_rows(batch_df).select(*batch_df.columns, KEY), batch)
