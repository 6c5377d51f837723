"""Route a batch of text lines to their warehouse tables or to the error area."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import routing
from landfall.functions.folder_names import (
    is_valid_raw_key,
    is_valid_escaped_key,
    decode_staged_line,
    encode_staged_line,
)
from landfall.location import Location
from landfall.operators.merge import KEY, VERSION
from landfall.operators.staged import parse_lines
from landfall.sinks.catalog import Publisher
from landfall.sinks.error_area import ErrorArea
from landfall.sinks.text import write_partitioned_lines
from landfall.sinks.warehouse import DIGEST, Warehouse, destination_digest

# Lineage column holding each loaded row's staging key.
STAGE_KEY_COLUMN = "_stage_key"


@dataclass(frozen=True)
class Landing:
    """Appends inserts to their target tables and routes all other lines to the error area.

    Each batch is read once and staged as text, partitioned by destination and staging key. Each
    table then reads only its own partition, the rest is moved to the error area, and the staged
    copy is deleted. The staging folder and the error area must be on the same file system.
    ``files`` caps the output files per table and batch, which also limits write parallelism.
    """

    staging: Location
    warehouse: Warehouse
    errors: ErrorArea
    prefix: str = routing.TABLE_PREFIX
    files: int | None = None

    @classmethod
    def below(
        cls,
        folder: Location,
        prefix: str = routing.TABLE_PREFIX,
        publish: Publisher | None = None,
    ) -> "Landing":
        """Create a ``Landing`` with its staging, warehouse and error folders under ``folder``."""
        warehouse = Warehouse(folder / "warehouse", publish)
        return cls(folder / "staging", warehouse, ErrorArea(folder / "errors"), prefix)

    @property
    def outputs(self) -> list[Location]:
        """The output folders that hold numbered batches."""
        return [self.warehouse.folder, self.errors.folder]

    def land(
        self,
        lines: DataFrame,
        is_appendable: Column,
        batch: int,
        from_files: bool = False,
    ) -> None:
        """Load one batch idempotently: a retry writes any missing output without duplicates.

        ``lines`` must have ``line_text``, ``stage_key`` and the key's three component columns.
        ``is_appendable`` must be false for lines that are not JSON objects. With ``from_files``,
        the key is taken verbatim from the source folder and reused as the error folder's name.
        """
        key = F.col("stage_key")
        is_valid_key = is_valid_escaped_key(key) & (
            is_valid_raw_key(key) if from_files else F.lit(True)
        )
        should_append = (
            routing.choose_action(merge_updates=False) == routing.APPEND
        ) & is_appendable
        destination = F.when(should_append, routing.target_table(self.prefix)).alias(
            "destination"
        )
        # Prefix each insert with its target table: names may contain hyphens, so keys are ambiguous.
        line_prefix = F.concat(F.hex("destination"), F.lit(" "))
        routed_df = lines.select(
            destination, *encode_staged_line(key, F.col("line_text"), is_valid_key)
        ).select(
            F.coalesce(destination_digest(), F.lit(routing.ERROR_DESTINATION)).alias(
                DIGEST
            ),
            "key",
            F.concat_ws("", line_prefix, "line_text").alias("line_text"),
        )
        with self.staging.temporary(f"batch-{batch}") as staging_dir:
            write_partitioned_lines(routed_df, staging_dir, may_have_marks=from_files)
            error_dir = staging_dir / f"{DIGEST}={routing.ERROR_DESTINATION}"
            table_partitions = [
                child
                for child in staging_dir.children(f"{DIGEST}=")
                if child != error_dir.name
            ]
            for name in sorted(error_dir.children() if from_files else (), key=len):
                (error_dir / unquote(name)).publish(error_dir / name)
            if error_dir.exists():
                self.errors.batch_folder(batch).publish(error_dir)
            if table_partitions:
                self.warehouse.append(
                    _parse_staged_inserts(staging_dir), batch, self.files
                )

    def read(self, batch: int | None = None, from_files: bool = False) -> DataFrame:
        """Read back ``destination``, staging key, id and updatetime for one or all batches."""
        loaded_df = self.warehouse.read_fields(
            [KEY, VERSION], [STAGE_KEY_COLUMN], batch
        )
        key = F.col("folder_key" if from_files else "stage_key").alias("stage_key")
        errors_df = parse_lines(self.errors.read(batch)).select(
            F.lit(routing.ERROR_DESTINATION).alias("destination"), key, KEY, VERSION
        )
        return errors_df.unionByName(
            loaded_df.withColumnRenamed(STAGE_KEY_COLUMN, "stage_key")
        )


def _parse_staged_inserts(staging_dir: Location) -> DataFrame:
    reader = staging_dir.spark.read.schema(f"value string, {DIGEST} string, key string")
    lines = reader.text(staging_dir.path, lineSep="\n").filter(
        F.col(DIGEST) != routing.ERROR_DESTINATION
    )
    destination_hex = F.substring_index("value", " ", 1)
    decoded_line = decode_staged_line(
        F.col("key"), F.substr("value", F.length(destination_hex) + 2)
    )
    return lines.select(
        F.unhex(destination_hex).cast("string").alias("destination"),
        DIGEST,
        decoded_line["line_text"].alias("row_json"),
        decoded_line["folder_key"].alias(STAGE_KEY_COLUMN),
    )
