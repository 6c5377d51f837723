"""Readers for a data directory with one ``<table>.parquet`` file or directory per table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landfall.location import Location
from landfall.sources.messages import MESSAGE_SCHEMA, read_archive_stream

MESSAGES = "change_messages"
DEPOT_MESSAGES = "depot_messages"
STAGED_LINES = "staged_lines"
LEDGER = "offset_ledger"
CATALOG = "source_columns"

PARSE_TASKS_SETTING = "spark.landfall.parseTasks"

_DECLARED_SCHEMAS = {
    MESSAGES: MESSAGE_SCHEMA,
    DEPOT_MESSAGES: MESSAGE_SCHEMA,
    STAGED_LINES: (
        "dir_name string, file_name string, batch_no bigint, line_no bigint, line_text string"
    ),
}


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    schema = _DECLARED_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_location(spark, data_dir, name).path)


def read_messages(
    spark: SparkSession, data_dir: str, name: str = MESSAGES
) -> DataFrame:
    """Read archived change messages for parsing."""
    return repartition_for_parsing(read_table(spark, data_dir, name))


def read_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived staging-area lines for parsing."""
    return repartition_for_parsing(read_table(spark, data_dir, STAGED_LINES))


def stream_messages(
    spark: SparkSession, data_dir: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Replay the archived change messages as a stream."""
    return repartition_for_parsing(
        read_archive_stream(table_location(spark, data_dir, MESSAGES), topics)
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition into ``spark.landfall.parseTasks`` partitions, if that option is set.

    This increases parsing parallelism for archives with fewer Parquet row groups than cores.
    """
    num_tasks = df.sparkSession.conf.get(PARSE_TASKS_SETTING, None)
    return df.repartition(int(num_tasks)) if num_tasks else df
