"""The main ingestion job with upserts: merge a message stream into warehouse tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.batch.landing import Landing
from landfall.functions import routing
from landfall.functions.columns import with_column_no_pushdown
from landfall.functions.json_text import extract_text_fields, build_text_schema
from landfall.location import Location
from landfall.operators.envelopes import ARRIVAL_ORDER
from landfall.operators.merge import MERGE_KEY, Identity, build_merge_key
from landfall.operators.rejects import explode_elements, to_staging_lines
from landfall.runtime import cached
from landfall.sinks.catalog import Publisher
from landfall.sinks.folded import RANK, KeyedTable, Upkeep
from landfall.sinks.ledger import OffsetLedger
from landfall.sinks.merged_tables import MergedTables
from landfall.streaming.runner import CHECKPOINT, HOURLY_TRIGGER, Pace, run_with_ledger

SourceTable = tuple[str, str]


class StreamMerger:
    """Merges inserts and updates from selected source tables, using per-table key and version fields.

    The highest version is kept for each key, with ties broken by latest arrival. Merged rows store
    both version and arrival order, so the result is independent of batch boundaries. Table schemas
    evolve to include new fields. With ``register``, merged tables are registered in the catalog.

    With ``append_others``, inserts from all other tables are appended in the same pass and passed
    to ``publish``. Records that are neither merged nor appended are routed to the error area.
    """

    def __init__(
        self,
        folder: Location,
        identities: Mapping[SourceTable, Identity],
        prefix: str = routing.TABLE_PREFIX,
        compaction: Upkeep = Upkeep(),
        register: bool = False,
        append_others: bool = False,
        publish: Publisher | None = None,
    ):
        self.folder = folder
        self.identities = identities
        self.prefix = prefix
        self.append_others = append_others
        self.landing = Landing.below(folder, prefix, publish)
        self.ledger = OffsetLedger(folder / "ledger")
        keys_by_table = {
            self.name_of(source): identity.keys
            for source, identity in identities.items()
        }
        self.merged = MergedTables(
            folder / "merged", keys_by_table, compaction, register
        )

    def name_of(self, source: SourceTable) -> str:
        """Return the warehouse table name for a source database and table."""
        return self.prefix + ".".join(source)

    def table(self, source: SourceTable) -> KeyedTable:
        return self.merged.tables[self.name_of(source)]

    def run(self, messages: DataFrame, trigger: Pace = HOURLY_TRIGGER) -> None:
        """Merge a message stream, resuming from the checkpoint if one exists."""
        checkpoint = self.folder / CHECKPOINT
        run_with_ledger(
            messages, checkpoint, self.ledger, trigger, self.merge_batch, [self.folder]
        )

    def merge_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Merge one batch idempotently. A retry completes partial writes without duplicates."""
        is_valid = F.col("defect").isNull()
        is_merge_source = routing.is_source_in(list(self.identities))
        is_candidate = (
            is_valid
            & is_merge_source
            & (routing.choose_action(merge_updates=True) != routing.QUARANTINE)
        )
        field_names = [
            name
            for identity in self.identities.values()
            for name in (*identity.keys, identity.version)
        ]
        fields = F.when(
            is_candidate,
            extract_text_fields(F.col("row_json"), build_text_schema(field_names)),
        )
        key, version = self._key_and_version()
        lines = with_column_no_pushdown(
            to_staging_lines(explode_elements(messages)), "fields", fields
        ).select(
            "db_name",
            "tbl_name",
            "change_type",
            "stage_key",
            "line_text",
            (is_valid & ~is_merge_source & F.lit(self.append_others)).alias(
                "may_append"
            ),
            key.alias(MERGE_KEY),
            F.struct(version.alias("version"), *ARRIVAL_ORDER).alias(RANK),
        )
        has_merge_key = F.col(MERGE_KEY).isNotNull()
        with cached(lines):
            self.landing.land(
                lines.filter(~has_merge_key), F.col("may_append"), batch_id
            )
            upserts = lines.filter(has_merge_key).select(
                routing.target_table(self.prefix).alias("destination"),
                MERGE_KEY,
                RANK,
                F.col("line_text").alias("row_json"),
            )
            self.merged.merge(upserts, batch_id)

    def _key_and_version(self) -> tuple[Column, Column]:
        fields = F.col("fields")
        key = F.lit(None)
        version = F.lit(None)
        for identity in set(self.identities.values()):
            uses_identity = routing.is_source_in(
                [
                    source
                    for source, source_identity in self.identities.items()
                    if source_identity == identity
                ]
            )
            key = F.when(
                uses_identity, build_merge_key([fields[name] for name in identity.keys])
            ).otherwise(key)
            version = F.when(uses_identity, fields[identity.version]).otherwise(version)
        return key, version
