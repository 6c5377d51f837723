"""Write the change rows of a message stream to a staging area."""

from pyspark.sql import DataFrame

from landfall.functions.folder_names import encode_partitioned_line
from landfall.location import Location
from landfall.operators.envelopes import extract_json_rows
from landfall.runtime import get_shared_folder
from landfall.streaming.runner import HOURLY_TRIGGER, Pace, run, run_file_sink

DEBUG_TRIGGER = Pace(interval="10 seconds")


def _to_keyed_lines(messages: DataFrame) -> DataFrame:
    return (
        extract_json_rows(messages)
        .withColumnRenamed("row_json", "line_text")
        .select(*encode_partitioned_line())
    )


def stage_stream(
    messages: DataFrame,
    area: Location,
    checkpoint: Location,
    trigger: Pace = HOURLY_TRIGGER,
) -> None:
    """Write each change row exactly once as a JSON line, partitioned by staging key."""
    writer = _to_keyed_lines(messages).writeStream.format("text").partitionBy("key")
    run_file_sink(writer, area, checkpoint, trigger)


def print_stream(messages: DataFrame, trigger: Pace = DEBUG_TRIGGER) -> None:
    """Print the first rows of each batch that :func:`stage_stream` would write, without staging.

    Uses a temporary checkpoint, so previewing messages never causes a production job to skip them.
    """
    writer = (
        _to_keyed_lines(messages)
        .writeStream.format("console")
        .option("truncate", False)
    )
    with get_shared_folder(messages.sparkSession).temporary("watch") as checkpoint:
        run(writer, checkpoint, trigger)
