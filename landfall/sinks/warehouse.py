"""A directory of all-string tables, created on first use, whose schemas evolve with the source."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landfall.functions.columns import quoted
from landfall.functions.folder_names import HASHED_PREFIX, table_folder_name
from landfall.functions.json_text import TEXT_MAP_TYPE, extract_text_fields
from landfall.functions.table_columns import (
    MAX_COLUMNS,
    ROW_JSON_COLUMN,
    find_column_name,
    source_field,
    expand_json_columns,
    evolve_schema,
)
from landfall.location import Location
from landfall.runtime import collect_metadata, create_empty_df, run_concurrently
from landfall.sinks.catalog import Publisher
from landfall.sinks.tables import BATCH, BatchTable

# Rows routed to multiple tables are partitioned by this hash of their destination table name.
DIGEST = "destination_digest"

_TABLE = "table"
_TABLE_FOLDER = f"{_TABLE}="
_NAME_FILE = "_name"


def destination_digest() -> Column:
    return F.sha2("destination", 256).alias(DIGEST)


def hash_table_name(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()


def discover_fields(df: DataFrame) -> dict[str, list[str]]:
    """Return the field names found in ``row_json`` for each ``destination``, in a single pass.

    If a table has more than ``MAX_COLUMNS`` fields, only the most frequent are returned.
    """
    key_counts_df = df.groupBy(
        "destination", F.json_object_keys("row_json").alias("names")
    ).count()
    frequency_window = Window.partitionBy("destination").orderBy(
        F.desc("count"), "place", "name"
    )
    ordered_names = F.sort_array(F.collect_list(F.struct("place", "name")))["name"]
    fields_df = (
        key_counts_df.select("*", F.posexplode_outer("names").alias("place", "name"))
        .groupBy("destination", "name")
        .agg(F.min("place").alias("place"), F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= MAX_COLUMNS)
        .groupBy("destination")
        .agg(F.array_compact(ordered_names))
    )
    return dict(collect_metadata(fields_df, "tables"))


def plan_columns(
    existing_schema: Iterable[StructField],
    field_names: Sequence[str],
    reserved: Sequence[str],
) -> StructType:
    """Evolve a table's data schema. At the column limit, add a column for the full row JSON."""
    data_columns = (
        column
        for column in existing_schema
        if column.name not in (*reserved, ROW_JSON_COLUMN)
    )
    schema = evolve_schema(data_columns, field_names, reserved)
    return (
        schema.add(ROW_JSON_COLUMN, StringType())
        if len(schema) >= MAX_COLUMNS - 1
        else schema
    )


def project_to_schema(
    df: DataFrame, schema: StructType, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Project ``row_json`` onto a :func:`plan_columns` schema, keeping ``passthrough_columns``."""
    if ROW_JSON_COLUMN not in schema.names:
        return expand_json_columns(df, schema, passthrough_columns)
    return expand_json_columns(
        df.withColumn(ROW_JSON_COLUMN, F.col("row_json")),
        schema[:-1],
        [ROW_JSON_COLUMN, *passthrough_columns],
    )


def columns_to_field_map(
    columns: Iterable[StructField], reserved: Sequence[str] = ()
) -> Column:
    """Invert :func:`project_to_schema`: map each non-null source field to its string value."""
    data_columns = [column for column in columns if column.name not in reserved]
    map_args = (
        expr
        for column in data_columns
        for expr in (F.lit(source_field(column)), quoted(column.name))
    )
    field_map = F.create_map(*map_args).cast(TEXT_MAP_TYPE)
    if any(column.name == ROW_JSON_COLUMN for column in data_columns):
        field_map = F.coalesce(extract_text_fields(F.col(ROW_JSON_COLUMN)), field_map)
    return F.map_filter(field_map, lambda _, value: value.isNotNull())


class Warehouse:
    """Named tables in one directory. Names preserve case and may have any characters and length.

    ``publish`` publishes each written batch to the session catalog.
    """

    def __init__(self, folder: Location, publish: Publisher | None = None):
        self.folder = folder
        self.publish = publish

    def names(self) -> list[str]:
        """List the tables that contain at least one batch."""
        return [name for name in self.folder_owners() if self.table(name).numbers()]

    def folder_owners(self) -> list[str]:
        """List the names of all tables whose :meth:`table_folder` exists."""

        def resolve_table_name(folder_name: str) -> str:
            if folder_name.startswith(_TABLE_FOLDER + HASHED_PREFIX):
                return (self.folder / folder_name / _NAME_FILE).read_text()
            return unquote(folder_name.removeprefix(_TABLE_FOLDER))

        return [
            resolve_table_name(folder_name)
            for folder_name in self.folder.children(_TABLE_FOLDER)
        ]

    def table_folder(self, name: str) -> Location:
        """Return a table's directory. For a hashed name, store the original in a sidecar file."""
        encoded_name = table_folder_name(name)
        folder = self.folder / (_TABLE_FOLDER + encoded_name)
        if encoded_name.startswith(HASHED_PREFIX):
            (folder / _NAME_FILE).write_once(name)
        return folder

    def table(self, name: str) -> BatchTable:
        return BatchTable(self.table_folder(name))

    def declare(self, name: str, field_names: Sequence[str]) -> None:
        """Declare a table's schema before it has data, e.g. to match a downstream catalog table."""
        table = self.table(name)
        with table.folder.temporary(".draft") as temp_dir:
            table.adopt(
                temp_dir,
                evolve_schema([], [field for field in field_names if field != BATCH]),
                number=-1,
            )

    def append(
        self,
        df: DataFrame,
        batch: int | None = None,
        files: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append each row to its ``destination`` table, with one column per ``row_json`` field.

        Other columns of ``df`` pass through unchanged. Tables with identical schemas, such as
        shards, are written by one job. The input is scanned once per job, so it should be
        partitioned on disk by :func:`destination_digest`. Each table gains at most ``files`` files,
        or one per input split by default.
        """
        if DIGEST not in df.columns:
            df = df.select("*", destination_digest())
        passthrough_columns = [
            column
            for column in df.columns
            if column not in ("destination", DIGEST, "row_json")
        ]
        tables_by_schema = defaultdict(list)
        for name, field_names in discover_fields(df).items():
            table = self.table(name)
            existing_schema = table.schema(table.newest()) if table.numbers() else []
            tables_by_schema[
                tuple(
                    plan_columns(
                        existing_schema,
                        field_names,
                        [*passthrough_columns, BATCH, DIGEST, _TABLE],
                    )
                )
            ].append(name)

        def append_table_group(columns: tuple[StructField, ...]) -> None:
            table_names = tables_by_schema[columns]
            group_df = df.filter(
                F.col(DIGEST).isin([hash_table_name(name) for name in table_names])
            )
            group_df = project_to_schema(
                group_df, StructType(list(columns)), [*passthrough_columns, DIGEST]
            )
            with self.folder.temporary(".draft") as temp_dir:
                _write_tables(group_df, table_names, temp_dir, files, partition_by)
                for name in table_names:
                    table = self.table(name)
                    batch_number = table.next_number() if batch is None else batch
                    table.adopt(
                        temp_dir / f"{DIGEST}={hash_table_name(name)}",
                        group_df.schema[:-1],
                        batch_number,
                    )
                    if self.publish is not None:
                        self.publish(table, name, batch_number, partition_by)

        run_concurrently(self.folder.spark, append_table_group, tables_by_schema)

    def read_fields(
        self,
        fields: Sequence[str],
        passthrough_columns: Sequence[str] = (),
        batch: int | None = None,
    ) -> DataFrame:
        """Read ``destination``, the given fields and passthrough string columns from all tables.

        With ``batch``, only that batch is read. Tables that map the fields to the same column names
        share one scan, so the query plan does not grow with the number of tables.
        """
        paths_by_columns, destination = defaultdict(list), F.col(_TABLE)
        for name in self.folder_owners():
            table = self.table(name)
            batch_numbers = (
                table.numbers()
                if batch is None
                else [batch] * table.part(batch).exists()
            )
            if batch_numbers:
                schema = table.schema(batch_numbers[-1])
                folder = table.folder if batch is None else table.part(batch)
                paths_by_columns[
                    tuple(find_column_name(schema, field) for field in fields)
                ].append(folder.path)
            if (encoded_name := table_folder_name(name)).startswith(HASHED_PREFIX):
                destination = F.when(F.col(_TABLE) == encoded_name, name).otherwise(
                    destination
                )

        def scan_table_group(columns: Sequence[str | None]) -> DataFrame:
            schema = _string_schema_ddl(
                [*filter(None, columns), *passthrough_columns, _TABLE]
            )
            reader = self.folder.spark.read.schema(schema).option(
                "basePath", self.folder.path
            )
            values = (quoted(name) if name else F.lit(None) for name in columns)
            return reader.parquet(*paths_by_columns[columns]).select(
                destination, *values, *passthrough_columns
            )

        empty_df = create_empty_df(
            self.folder.spark,
            _string_schema_ddl(["destination", *fields, *passthrough_columns]),
        )
        return reduce(
            DataFrame.union, map(scan_table_group, paths_by_columns), empty_df
        )


def _write_tables(
    df: DataFrame,
    table_names: Sequence[str],
    target: Location,
    files: int | None,
    partition_by: Sequence[str],
) -> None:
    """Write one directory per digest. A single table needs no partitioning or shuffle by digest."""
    if len(table_names) == 1:
        df = df.drop(DIGEST)
        target = target / f"{DIGEST}={hash_table_name(table_names[0])}"
    partition_columns = (
        [DIGEST, *partition_by] if len(table_names) > 1 else partition_by
    )
    if partition_by:
        df = df.hint("rebalance", *partition_columns)
    elif files is not None and partition_columns:
        df = df.repartition(DIGEST, F.pmod(F.xxhash64(*map(quoted, df.columns)), files))
    elif files is not None:
        df = df.coalesce(files)
    df.write.partitionBy(*partition_columns).parquet(target.path)


def _string_schema_ddl(column_names: Sequence[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in column_names)
