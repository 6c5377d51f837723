"""Track staged files across incremental passes so that each file is processed once."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.location import Location
from landfall.runtime import collect_metadata
from landfall.sinks.tables import BATCH, VersionedTable
from landfall.sources.staging_area import (
    FILE_SCHEMA,
    list_hidden_staged_files,
    list_staged_files,
    read_staged_files,
)

_FILE_KEY_COLUMNS = ["file_path", "modified_ms"]
_MAX_FILES_PER_PASS = 5_000_000


@dataclass(frozen=True)
class Journal:
    """Records which files each pass has claimed from a staging area or one of its key partitions.

    Source files are owned by their producer, so they are marked as processed rather than deleted.
    Passes are numbered from 1, and an incomplete pass is retried with the same files. Each pass
    lists the area once, reads only its claimed files, and drops entries for deleted files.
    """

    area: Location
    folder: Location
    stage_key: str | None = None

    def current_pass(self) -> int:
        """Return the number of the incomplete pass if there is one, otherwise the next number."""
        last_pass = max(self._claims.numbers(), default=0)
        return (
            last_pass + 1
            if last_pass == 0 or self._end_mark(last_pass).exists()
            else last_pass
        )

    def claim(self, pass_no: int) -> DataFrame:
        """Claim the files not claimed by an earlier pass and read their lines."""
        if pass_no not in self._claims.numbers():
            files = self._list()
            if pass_no > 1:
                files = files.join(
                    self._claims.read(pass_no - 1), _FILE_KEY_COLUMNS, "left"
                )
            existing_pass_no = F.col("pass_no") if pass_no > 1 else F.lit(None)
            self._claims.write(
                files.withColumn(
                    "pass_no", F.coalesce(existing_pass_no, F.lit(pass_no))
                ),
                pass_no,
            )
        claimed_df = self._claims.read(pass_no).filter(F.col("pass_no") == pass_no)
        files = collect_metadata(claimed_df, "new staged files", _MAX_FILES_PER_PASS)
        paths = [self._readable(row.file_path, row.modified_ms) for row in files]
        return read_staged_files(self.area.spark, paths, self.stage_key)

    def finish(self, pass_no: int) -> None:
        """Mark a pass as complete once its lines are durably written."""
        self._end_mark(pass_no).write_once("")

    def retired_files(self) -> DataFrame:
        """List the fully processed files, which their producer can now safely delete."""
        return (
            self._claims.read()
            .filter(F.col("pass_no") < self.current_pass())
            .select("file_path")
        )

    @property
    def _claims(self) -> VersionedTable:
        return VersionedTable(self.folder / "claims")

    def _end_mark(self, pass_no: int) -> Location:
        return self._claims.part(pass_no) / "_finished"

    def _list(self) -> DataFrame:
        files = list_staged_files(self.area, self.stage_key)
        hidden_files = [
            (file.path, file.modified_ms())
            for file in list_hidden_staged_files(self.area)
        ]
        if self.stage_key is not None:
            hidden_files = [
                entry
                for entry in hidden_files
                if entry[0].split("/")[-2].endswith(f"={self.stage_key}")
            ]
        if not hidden_files:
            return files
        arrow_table = pa.table(list(zip(*hidden_files)), names=_FILE_KEY_COLUMNS)
        return files.union(self.area.spark.createDataFrame(arrow_table, FILE_SCHEMA))

    def _readable(self, path: str, modified_ms: int) -> str:
        """Return a readable path, copying files prefixed with ``_`` or ``.``, which Spark skips."""
        *_, parent_folder, key_folder, name = path.split("/")
        if not name.startswith(("_", ".")):
            return path
        batch_folder = (
            parent_folder
            if parent_folder.startswith(f"{BATCH}=")
            else f"{BATCH}={modified_ms}"
        )
        target = (
            self.folder
            / f"copies-{modified_ms}"
            / batch_folder
            / key_folder
            / f"copy{name}"
        )
        with target.drafting() as temp_file:
            Location(self.area.spark, path).copy_to(temp_file)
        return target.path
