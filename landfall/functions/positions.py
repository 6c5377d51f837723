"""Consumer positions, stored as JSON of the form ``{topic: {partition: next offset to read}}``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from landfall.functions.columns import evaluate_once
from landfall.functions.json_text import parse_json_strict
from landfall.functions.typed_text import from_text

# The position before the first message, and the status codes of ledger entries.
EARLIEST = "earliest"
CURRENT = 9
HISTORY = 1


def parse_partition_offsets(position: Column) -> Column:
    """Parse a position into an array of ``struct<topic, msg_partition, next_offset>``.

    Return an empty array for ``earliest``, null or malformed input.
    """

    def parse_topic_offsets(topic: Column) -> Column:
        return F.transform(
            F.map_entries(topic["value"]),
            lambda partition: F.struct(
                topic["key"].alias("topic"),
                from_text(partition["key"], IntegerType()).alias("msg_partition"),
                partition["value"].alias("next_offset"),
            ),
        )

    def validate_offsets(offsets: Column) -> Column:
        is_complete = F.forall(
            offsets,
            lambda x: x["msg_partition"].isNotNull() & x["next_offset"].isNotNull(),
        )
        return F.when(is_complete, offsets).otherwise(F.array())

    topics = F.map_entries(
        parse_json_strict(position, "map<string,map<string,bigint>>")
    )
    return evaluate_once(
        F.flatten(F.transform(topics, parse_topic_offsets)), validate_offsets
    )
