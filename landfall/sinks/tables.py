"""Parquet tables stored as numbered directories that are immutable once published.

Writing the same number again preserves the first write. This makes every job here idempotent and
safe to retry after a failure.
"""

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from landfall.location import Location

BATCH = "landed_batch"
DEFAULT_FILE_COUNT = 4

_SCHEMA_FILE = "_schema.json"
_NUMBERING_FILE = "_numbering"


def bind_batch_numbering(
    outputs: Iterable[Location], numbering_source: Location
) -> None:
    """Bind output directories to the ledger or journal that assigns their batch numbers.

    A second job, or one whose ledger was lost, would reuse the same numbers, and its batches would
    be mistaken for replays and dropped. Such a job fails here instead.
    """
    token = (numbering_source / _NUMBERING_FILE).write_once(uuid.uuid4().hex)
    for output in outputs:
        if (output / _NUMBERING_FILE).write_once(token) != token:
            raise RuntimeError(
                f"the batches in {output.path} were not numbered by {numbering_source.path}; "
                "use a new folder"
            )


def assign_batch_number(df: DataFrame, registry: Location) -> int:
    """Assign a batch number by content fingerprint, starting at 1.

    Identical input gets the same number, so a rerun adds nothing, while different input is added
    in full.
    """
    hash_inputs = [
        expr for column in map(F.col, df.columns) for expr in (column, column.isNull())
    ]
    row_count, checksum = df.select(
        F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(20)"))
    ).first()
    entry = registry / f"delivery-{row_count}-{checksum}"
    return int(entry.write_once(str(len(registry.children("delivery-")) + 1)))


def repartition_for_write(df: DataFrame, num_files: int | None) -> DataFrame:
    """Repartition to write ``num_files`` files, one per task.

    None keeps Spark's existing partitioning, which suits large tables and avoids a shuffle.
    """
    return df if num_files is None else df.repartition(num_files)


class _NumberedFolders:
    label: str

    def __init__(self, folder: Location):
        self.folder = folder

    def numbers(self) -> list[int]:
        """List the published batch or version numbers in ascending order."""
        prefix = f"{self.label}="
        return sorted(
            int(name.removeprefix(prefix)) for name in self.folder.children(prefix)
        )

    def newest(self) -> int:
        """Return the highest published number."""
        numbers = self.numbers()
        if not numbers:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return numbers[-1]

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def part(self, number: int) -> Location:
        """Return the directory of a batch or version."""
        return self.folder / f"{self.label}={number}"

    def schema(self, number: int) -> StructType:
        """Return the schema of a batch or version, including partition columns."""
        return StructType.fromJson(
            json.loads((self.part(number) / _SCHEMA_FILE).read_text())
        )

    def adopt(self, temp_dir: Location, schema: StructType, number: int) -> None:
        """Publish a directory of Parquet files written for this table. It may be empty."""
        (temp_dir / _SCHEMA_FILE).write_text(schema.json())
        self.part(number).publish(temp_dir)

    def _publish(
        self, df: DataFrame, number: int | None, partition_by: Sequence[str]
    ) -> int:
        number = self.next_number() if number is None else number
        with self.folder.temporary(".draft") as temp_dir:
            df.write.partitionBy(*partition_by).parquet(temp_dir.path)
            self.adopt(temp_dir, df.schema, number)
        return number


class BatchTable(_NumberedFolders):
    """An append-only table with one directory per batch. Later batches may add columns."""

    label = BATCH

    def append(
        self, df: DataFrame, batch: int | None = None, partition_by: Sequence[str] = ()
    ) -> int:
        """Append rows as the given batch (the next one by default) and return its number."""
        return self._publish(df, batch, partition_by)

    def read(
        self, batches: Sequence[int] | None = None, with_batch: bool = False
    ) -> DataFrame:
        """Read the given batches (all by default) using the schema of the latest among them."""
        if batches is None:
            latest_batch = self.newest()
            paths = [self.folder.path]
        else:
            latest_batch = max(batches)
            paths = [self.part(batch).path for batch in batches]
        reader = self.folder.spark.read.schema(
            self.schema(latest_batch).add(BATCH, LongType())
        )
        df = reader.option("basePath", self.folder.path).parquet(*paths)
        return df if with_batch else df.drop(BATCH)


class VersionedTable(_NumberedFolders):
    """A table that stores a full snapshot per version. Earlier versions remain readable."""

    label = "table_version"

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write rows as the given version (the next one by default) and read that version back.

        The input may be derived from an earlier version of the same table.
        """
        return self.read(self._publish(df, version, partition_by))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest one by default."""
        version = self.newest() if version is None else version
        return self.folder.spark.read.schema(self.schema(version)).parquet(
            self.part(version).path
        )

    def read_all(self, version_column: str) -> DataFrame:
        """Read all versions, with each row's version number in ``version_column``."""
        schema = self.schema(self.newest()).add(self.label, LongType())
        df = self.folder.spark.read.schema(schema).parquet(self.folder.path)
        return df.withColumnRenamed(self.label, version_column)
