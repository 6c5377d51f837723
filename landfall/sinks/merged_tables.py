"""A directory of upsert tables with per-table keys, automatic creation and schema evolution."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.table_columns import find_column_name
from landfall.location import Location
from landfall.operators.merge import MERGE_KEY, last_per_key
from landfall.runtime import materialize, run_concurrently
from landfall.sinks.catalog import to_catalog_name, register_merged
from landfall.sinks.folded import BUCKET, PART, RANK, KeyedTable, Upkeep
from landfall.sinks.tables import BATCH
from landfall.sinks.warehouse import (
    DIGEST,
    Warehouse,
    destination_digest,
    hash_table_name,
    project_to_schema,
    discover_fields,
    plan_columns,
)

_RESERVED_COLUMNS = (RANK, BATCH, PART, BUCKET, MERGE_KEY, "_alone", "_hash", "_row")


class MergedTables:
    """A set of upsert tables, where ``keys`` maps each table name to its key fields.

    With ``register``, the catalog is updated after every merge.
    """

    def __init__(
        self,
        folder: Location,
        keys: Mapping[str, Sequence[str]],
        policy: Upkeep = Upkeep(),
        register: bool = False,
    ):
        self.spark = folder.spark
        self.register = register
        self.tables = {
            name: KeyedTable(Warehouse(folder).table_folder(name), key_fields, policy)
            for name, key_fields in keys.items()
        }

    def start_from(self, name: str, snapshot_df: DataFrame) -> None:
        """Bootstrap a table from an initial snapshot cast to strings, unless it already exists."""
        self.tables[name].start_from(snapshot_df)
        if self.register:
            register_merged(self.tables[name], name)

    def take_over(self, name: str) -> None:
        """Bootstrap from the named catalog table and register the merged table in its place."""
        if not self.tables[name].numbers():
            self.tables[name].start_from(self.spark.table(to_catalog_name(name)))
        register_merged(self.tables[name], name, take_name=True)

    def merge(self, df: DataFrame, batch: int) -> None:
        """Upsert a batch with columns ``destination``, ``MERGE_KEY``, ``RANK`` and ``row_json``.

        A single aggregation selects the latest row per key for all tables. Replaying a batch is
        idempotent: it completes any unfinished work and changes nothing else.
        """
        deduplicated_df = last_per_key(df, ["destination", MERGE_KEY], [RANK])
        latest_df = materialize(
            deduplicated_df.select("*", destination_digest()), partition_by=[DIGEST]
        )
        fields_by_table = discover_fields(latest_df)

        def merge_into(name: str) -> None:
            table = self.tables[name]
            existing_schema = table.version().schema if table.numbers() else []
            schema = plan_columns(
                existing_schema,
                [*table.keys, *fields_by_table[name]],
                _RESERVED_COLUMNS,
            )
            if any(find_column_name(schema, key) != key for key in table.keys):
                raise ValueError(
                    f"the key fields of {name} cannot name columns: {table.keys}"
                )
            table_df = latest_df.filter(F.col(DIGEST) == hash_table_name(name))
            table.merge(project_to_schema(table_df, schema, [RANK]), batch)
            if self.register:
                register_merged(table, name)

        run_concurrently(self.spark, merge_into, fields_by_table)
