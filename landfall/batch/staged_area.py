"""Load an entire staging area in incremental passes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.batch.journal import Journal
from landfall.batch.landing import Landing
from landfall.functions import routing
from landfall.operators.merge import KEY
from landfall.operators.staged import is_json_object_line
from landfall.sinks.tables import BatchTable, bind_batch_numbering

# Decodes a database or table name taken from a folder name.
NameParser = Callable[[Column], Column]


def as_written(name: Column) -> Column:
    return name


def ingest_staged_lines(
    lines: DataFrame, landing: Landing, batch: int, parse_name: NameParser
) -> None:
    """Load staged lines as one batch. Folder names are split before they are decoded."""
    key_parts = routing.split_stage_key(F.col("folder_key"))
    key_parts |= {
        col_name: parse_name(key_parts[col_name])
        for col_name in ("db_name", "tbl_name")
    }
    routed_df = lines.select("folder_key", "line_text").withColumns(key_parts)
    landing.land(
        routed_df.withColumnRenamed("folder_key", "stage_key"),
        is_json_object_line(),
        batch,
        from_files=True,
    )


@dataclass(frozen=True)
class AreaLanding:
    """Appends staged INSERT partitions to their tables and routes the rest to the error area."""

    journal: Journal
    landing: Landing
    read_name: NameParser = as_written

    def run_pass(self) -> DataFrame:
        """Load pending files and return line and distinct id counts per folder and destination."""
        bind_batch_numbering(self.landing.outputs, self.journal.folder)
        pass_no = self.journal.current_pass()
        reports = BatchTable(self.journal.folder / "reports")
        ingest_staged_lines(
            self.journal.claim(pass_no), self.landing, pass_no, self.read_name
        )
        reports.append(self._count_arrivals(pass_no), pass_no)
        self.journal.finish(pass_no)
        return reports.read([pass_no])

    def _count_arrivals(self, pass_no: int) -> DataFrame:
        dir_name = F.concat(F.lit(routing.FOLDER_PREFIX), "stage_key").alias("dir_name")
        return (
            self.landing.read(pass_no, from_files=True)
            .groupBy(dir_name, "destination")
            .agg(
                F.count("*").alias("line_count"),
                F.count_distinct(KEY).alias("id_count"),
            )
        )
