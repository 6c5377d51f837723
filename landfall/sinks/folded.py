"""Merge-on-read tables whose update cost scales with change volume rather than table size.

Rows are bucketed by key hash. Each batch appends its rows as a *delta*, which is merged at read
time. A bucket is compacted only when its pending deltas exceed a fraction of its base size. A
*version* is a small manifest file listing the location of each bucket and pending delta;
publishing it is the only step visible to readers.
"""

import json
import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.columns import quoted
from landfall.location import Location, PublishedFolders
from landfall.operators.merge import (
    MERGE_KEY,
    cast_to_strings,
    last_per_key,
    upsert,
    with_merge_key,
)
from landfall.operators.screening import screen
from landfall.runtime import collect_metadata, materialize, create_empty_df
from landfall.sinks.tables import BATCH, repartition_for_write

# Data directories are named <PART>=<name>/<BUCKET>=<number>. Deltas are not bucketed.
PART = "_part"
BUCKET = "_bucket"
UNBUCKETED = -1
# Precedence column for rows with the same key; null for rows that predate the first merge.
RANK = "_rank"

_VERSION_PREFIX = "version-"
_KEYS_FILE = "keys.json"
_MAX_WAITING_PARTS = 16


@dataclass(frozen=True)
class Upkeep:
    """Layout, compaction and retention settings for a table.

    A ``rewrite_share`` of 0 compacts every bucket that a batch touches. The table is rebucketed
    when the average bucket exceeds twice ``bucket_bytes``. ``files`` sets the file count per
    compacted bucket. With ``keep_versions``, files written by this run are deleted once none of the
    latest ``keep_versions`` versions references them.
    """

    rewrite_share: float = 0.1
    bucket_bytes: int = 512 * 1024 * 1024
    files: int | None = None
    keep_versions: int | None = None

    def __post_init__(self):
        if self.keep_versions is not None and self.keep_versions < 2:
            raise ValueError(
                "keep at least 2 versions, since a repeated batch reads the former"
            )


@dataclass(frozen=True)
class VersionManifest:
    """A version's schema, delta parts, and per-bucket base part, base size and pending bytes."""

    schema_json: str
    bases: list[str]
    base_bytes: list[int]
    waiting_bytes: list[int]
    changes: list[str]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))

    @property
    def buckets(self) -> range:
        return range(len(self.bases))

    def base_parts(self, buckets: Collection[int]) -> list[tuple[str, int]]:
        return [
            (self.bases[bucket], bucket)
            for bucket in buckets
            if self.base_bytes[bucket]
        ]

    def change_parts(self) -> list[tuple[str, int]]:
        return [(part, UNBUCKETED) for part in self.changes]


class MergeOnReadTable:
    """A table whose rows are reduced by ``merge_fn`` to one state per value of ``keys``.

    ``merge_fn`` must return the same result regardless of how its input was split or previously
    merged, and must be idempotent for duplicate changes. ``cluster_by`` is an expression over the
    keys that colocates rows with equal values in one bucket; choose it so that each batch touches
    few buckets. Later batches may add columns.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        policy: Upkeep = Upkeep(),
        cluster_by: Column | None = None,
    ):
        self.folder = folder
        self.parts = folder / "parts"
        self.keys = keys
        self.fold = merge_fn
        self.upkeep = policy
        self._hash = (
            F.xxhash64(*map(quoted, keys))
            if cluster_by is None
            else F.xxhash64(cluster_by)
        )
        self._own = PublishedFolders()

    def numbers(self) -> list[int]:
        """List the batch numbers that have a published version, in ascending order."""
        names = self.folder.children(_VERSION_PREFIX)
        return sorted(int(name.removeprefix(_VERSION_PREFIX)) for name in names)

    def version(self, batch: int | None = None) -> VersionManifest:
        """Return the manifest as of the given batch, or the latest one by default."""
        if batch is None or not self._version_file(batch).exists():
            batch_numbers = [n for n in self.numbers() if batch is None or n <= batch]
            if not batch_numbers:
                raise FileNotFoundError(
                    f"nothing has been written to {self.folder.path}"
                )
            batch = batch_numbers[-1]
        return VersionManifest(**json.loads(self._version_file(batch).read_text()))

    def merge(self, rows: DataFrame, batch: int) -> None:
        """Merge a batch whose rows have already been reduced per key.

        A replayed batch is still evaluated, because a stateful stream cannot proceed otherwise.
        """
        batch_numbers = self.numbers()
        if batch in batch_numbers:
            rows.write.format("noop").mode("append").save()
            return
        if batch_numbers:
            version = self._add_changes(self.version(batch_numbers[-1]), rows, batch)
            version = self._rewrite_due(version, batch)
        else:
            version = self._write_whole(rows, f"first-{batch}", 1)
        target_buckets = math.ceil(sum(version.base_bytes) / self.upkeep.bucket_bytes)
        if target_buckets > 2 * len(version.buckets):
            version = self._write_whole(
                self._read(version), f"split-{batch}", target_buckets
            )
        self._version_file(batch).write_once(json.dumps(asdict(version)))
        if self.upkeep.keep_versions:
            self._own.keep_only(self._needed(self.upkeep.keep_versions))

    def read(self, batch: int | None = None) -> DataFrame:
        """Read the snapshot as of the given batch, or the latest one by default."""
        return self._read(self.version(batch))

    def read_near(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Read unmerged data, pruned to the buckets for the keys of already written ``rows``."""
        version = self.version(batch)
        return self._unfolded(version, self._shares(rows, version).keys())

    def superseded(self, keep_versions: int) -> list[Location]:
        """List directories unreferenced by the latest versions, so their owner can delete them."""
        referenced_paths = {
            folder.qualified_path for folder in self._needed(keep_versions)
        }
        folders = (self.parts / f"{PART}=*" / f"{BUCKET}=*").matches()
        return [
            folder
            for folder in folders
            if folder.qualified_path not in referenced_paths
        ]

    def part_folder(self, part: str, bucket: int) -> Location:
        return self.parts / f"{PART}={part}" / f"{BUCKET}={bucket}"

    def _read(self, version: VersionManifest) -> DataFrame:
        dirty_buckets = {
            bucket for bucket in version.buckets if version.waiting_bytes[bucket]
        }
        clean_df = self._scan(
            version, version.base_parts(set(version.buckets) - dirty_buckets)
        )
        if not dirty_buckets:
            return clean_df
        delta_df = self._changes(version, dirty_buckets)
        candidate_df, unmatched_df = screen(
            self._scan(version, version.base_parts(dirty_buckets)), delta_df, self.keys
        )
        return clean_df.unionByName(unmatched_df).unionByName(
            self.fold(candidate_df.unionByName(delta_df))
        )

    def _add_changes(
        self, version: VersionManifest, rows: DataFrame, batch: int
    ) -> VersionManifest:
        part, schema = f"changes-{batch}", version.schema
        new_columns = [
            column for column in rows.schema if column.name not in schema.names
        ]
        version = replace(
            version, schema_json=StructType([*schema, *new_columns]).json()
        )
        delta_bytes = self._write(rows, part, [UNBUCKETED])[UNBUCKETED]
        fractions = self._shares(self._scan(version, [(part, UNBUCKETED)]), version)
        pending_bytes = list(version.waiting_bytes)
        for bucket, fraction in fractions.items():
            pending_bytes[bucket] += math.ceil(delta_bytes * fraction)
        delta_parts = [*version.changes, part] if fractions else version.changes
        return replace(version, waiting_bytes=pending_bytes, changes=delta_parts)

    def _rewrite_due(self, version: VersionManifest, batch: int) -> VersionManifest:
        """Compact buckets over the threshold, and consolidate delta parts if too many remain."""
        bases = list(version.bases)
        base_bytes = list(version.base_bytes)
        pending_bytes = list(version.waiting_bytes)
        threshold = self.upkeep.rewrite_share
        if to_compact := [
            b for b in version.buckets if pending_bytes[b] > threshold * base_bytes[b]
        ]:
            part = f"base-{batch}"
            merged_df = self.fold(self._unfolded(version, to_compact))
            written_bytes = self._write(
                merged_df, part, to_compact, len(bases), self.upkeep.files
            )
            for bucket, size in written_bytes.items():
                bases[bucket], base_bytes[bucket], pending_bytes[bucket] = part, size, 0
        dirty_buckets = [b for b in version.buckets if pending_bytes[b]]
        delta_parts = version.changes if dirty_buckets else []
        if len(delta_parts) > _MAX_WAITING_PARTS:
            delta_parts = [f"gathered-{batch}"]
            self._write(
                self.fold(self._changes(version, dirty_buckets)),
                delta_parts[0],
                [UNBUCKETED],
            )
        return VersionManifest(
            version.schema_json, bases, base_bytes, pending_bytes, delta_parts
        )

    def _write_whole(
        self, rows: DataFrame, part: str, num_buckets: int
    ) -> VersionManifest:
        base_bytes = list(
            self._write(
                rows, f"{part}-of-{num_buckets}", range(num_buckets), num_buckets
            ).values()
        )
        return VersionManifest(
            rows.schema.json(),
            [f"{part}-of-{num_buckets}"] * num_buckets,
            base_bytes,
            [0] * num_buckets,
            [],
        )

    def _write(
        self,
        rows: DataFrame,
        part: str,
        buckets: Sequence[int],
        num_buckets: int = 1,
        files: int | None = None,
    ) -> dict[int, int]:
        """Write rows to the given subset of ``num_buckets`` buckets and return bytes per bucket."""
        with self.parts.temporary(".draft") as temp_dir:
            if len(buckets) == 1:
                repartition_for_write(rows, files).write.parquet(
                    (temp_dir / f"{BUCKET}={buckets[0]}").path
                )
            else:
                salt = F.pmod(F.hash(*map(quoted, self.keys)), files or 1)
                bucketed_df = rows.withColumn(BUCKET, F.pmod(self._hash, num_buckets))
                repartitioned_df = bucketed_df.repartition(
                    len(buckets) * (files or 1), BUCKET, salt
                )
                repartitioned_df.write.partitionBy(BUCKET).parquet(temp_dir.path)
            for name in temp_dir.children(f"{BUCKET}="):
                self._own.publish(
                    temp_dir / name, self.part_folder(part, int(name.partition("=")[2]))
                )
        return {bucket: self.part_folder(part, bucket).size() for bucket in buckets}

    def _shares(self, rows: DataFrame, version: VersionManifest) -> dict[int, float]:
        """Return the fraction of ``rows`` that falls in each affected bucket."""
        if len(version.buckets) == 1:
            return {} if rows.isEmpty() else {0: 1.0}
        counts_df = rows.groupBy(F.pmod(self._hash, len(version.buckets))).count()
        counts = dict(collect_metadata(counts_df, "buckets"))
        total = sum(counts.values())
        return {bucket: count / total for bucket, count in counts.items()}

    def _unfolded(
        self, version: VersionManifest, buckets: Collection[int]
    ) -> DataFrame:
        dirty_buckets = [bucket for bucket in buckets if version.waiting_bytes[bucket]]
        base_df = self._scan(version, version.base_parts(buckets))
        return (
            base_df.unionByName(self._changes(version, dirty_buckets))
            if dirty_buckets
            else base_df
        )

    def _changes(self, version: VersionManifest, buckets: Collection[int]) -> DataFrame:
        delta_df = self._scan(version, version.change_parts())
        if len(buckets) == len(version.buckets):
            return delta_df
        return delta_df.filter(
            F.pmod(self._hash, len(version.buckets)).isin(list(buckets))
        )

    def _scan(
        self, version: VersionManifest, parts: Sequence[tuple[str, int]]
    ) -> DataFrame:
        spark = self.folder.spark
        schema = version.schema.toNullable()
        if not parts:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(self.part_folder(*part).path for part in parts))

    def _needed(self, keep_versions: int) -> list[Location]:
        versions = map(self.version, self.numbers()[-keep_versions:])
        parts = (
            part
            for v in versions
            for part in v.base_parts(v.buckets) + v.change_parts()
        )
        return [self.part_folder(*part) for part in parts]

    def _version_file(self, batch: int) -> Location:
        return self.folder / f"{_VERSION_PREFIX}{batch}"


class KeyedTable(MergeOnReadTable):
    """An all-string upsert table where the row with the highest ``RANK`` per key replaces the rest.

    Rows that no merged row has matched are retained, including duplicates. A key containing a null
    never matches.
    """

    def __init__(
        self, folder: Location, keys: Sequence[str], policy: Upkeep = Upkeep()
    ):
        super().__init__(folder, keys, self._keep_winners, policy)

    @classmethod
    def open(cls, folder: Location) -> "KeyedTable":
        """Open an existing table using its stored merge key."""
        return cls(folder, json.loads((folder / _KEYS_FILE).read_text()))

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Bootstrap the table from an initial snapshot as version 0, unless it already exists."""
        if not self.numbers():
            missing_keys = {
                key: F.lit(None).cast("string")
                for key in self.keys
                if key not in snapshot_df.columns
            }
            if {key.lower() for key in missing_keys} & {
                name.lower() for name in snapshot_df.columns
            }:
                raise ValueError(
                    f"the stored table spells {', '.join(missing_keys)} in another case"
                )
            self.merge(
                cast_to_strings(snapshot_df.drop(BATCH, RANK)).withColumns(
                    missing_keys
                ),
                batch=0,
            )

    def merge(self, rows: DataFrame, batch: int) -> None:
        """Merge a batch. Fails if the merge key has changed, because rows are bucketed by key."""
        keys_json = json.dumps(list(self.keys))
        if (self.folder / _KEYS_FILE).write_once(keys_json) != keys_json:
            raise ValueError(
                f"{self.folder.path} was not merged by {keys_json}; use a new folder"
            )
        super().merge(rows, batch)

    def _keep_winners(self, rows: DataFrame) -> DataFrame:
        rows = with_merge_key(rows, self.keys)
        rank = F.col(RANK)
        ranked_df = rows.filter(rank.isNotNull()).withColumn(
            "_alone", F.when(F.isnull(MERGE_KEY), rank)
        )
        latest_df = materialize(
            last_per_key(ranked_df, [MERGE_KEY, "_alone"], [RANK]).drop("_alone")
        )
        return upsert(rows.filter(rank.isNull()), latest_df, MERGE_KEY).drop(MERGE_KEY)
