"""Dead-letter storage for text lines that failed to load, partitioned by batch and staging key."""

from pyspark.sql import DataFrame

from landfall.functions.folder_names import encode_partitioned_line
from landfall.location import Location
from landfall.sinks.tables import BATCH
from landfall.sinks.text import write_partitioned_lines
from landfall.sources.staging_area import read_staging_area


class ErrorArea:
    """Stores rejected lines in the staging area layout, so they can be loaded or merged later."""

    def __init__(self, folder: Location):
        self.folder = folder

    def batch_folder(self, batch: int) -> Location:
        return self.folder / f"{BATCH}={batch}"

    def keep(self, lines: DataFrame, batch: int, may_have_marks: bool = False) -> None:
        """Write a batch's ``line_text`` values unchanged, partitioned by ``stage_key``."""
        with self.batch_folder(batch).drafting() as temp_dir:
            write_partitioned_lines(
                lines.select(*encode_partitioned_line()), temp_dir, may_have_marks
            )

    def read(self, batch: int | None = None) -> DataFrame:
        """Read the lines of one batch, or of all batches if ``batch`` is None."""
        return read_staging_area(
            self.folder if batch is None else self.batch_folder(batch)
        )
