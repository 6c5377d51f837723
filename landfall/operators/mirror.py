"""Mirror the live rows of all source tables by applying the feed's changes and truncates.

The mirror state stores the latest change for every row. Deletes are retained as tombstones, so a
late-arriving older change cannot restore a deleted row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.routing import DELETE, INSERT, ROW_CHANGE_TYPES, TRUNCATE
from landfall.functions.times import from_millis
from landfall.operators.envelopes import (
    COMMIT_ORDER,
    CHANGE_ID_COLUMNS,
    ROW_KEY,
    TABLE,
    decode_as_json,
    explode_json,
    with_key_and_version,
)
from landfall.operators.merge import KEY, VERSION, last_per_key
from landfall.runtime import broadcast_if_small


def extract_row_events(messages: DataFrame, keep_keyless: bool = False) -> DataFrame:
    """Extract keyed changes and truncates that have a commit time. Truncates have a null id.

    With ``keep_keyless``, inserts without an id are also kept, with their change ID as a surrogate
    key.
    """
    change_type = F.col("change_type")
    valid_envelopes = decode_as_json(messages).filter(
        F.col("is_named") & F.col("commit_ms").isNotNull()
    )
    # Represent a truncate as a single empty row, so the messages are scanned only once.
    data = F.when(change_type == TRUNCATE, F.lit(["{}"])).otherwise(F.col("data"))
    events = with_key_and_version(
        explode_json(valid_envelopes.withColumn("data", data))
    )
    if keep_keyless:
        surrogate_key = F.when(
            change_type == INSERT, F.concat_ws("/", *CHANGE_ID_COLUMNS)
        )
        events = events.withColumn(KEY, F.coalesce(KEY, surrogate_key))
    is_applicable = (change_type == TRUNCATE) | (
        change_type.isin(*ROW_CHANGE_TYPES) & F.col(KEY).isNotNull()
    )
    return events.filter(is_applicable).select(
        *ROW_KEY, *COMMIT_ORDER, change_type, VERSION, "row_json"
    )


def get_latest_changes(events: DataFrame) -> DataFrame:
    """Return the latest change per row and the latest truncate per table."""
    return last_per_key(events, ROW_KEY, COMMIT_ORDER)


def extract_truncates(events: DataFrame) -> DataFrame:
    return events.filter(F.col(KEY).isNull()).select(
        *TABLE, F.col("commit_ms").alias("truncated_ms")
    )


def get_latest_truncates(truncates: DataFrame) -> DataFrame:
    return truncates.groupBy(*TABLE).agg(F.max("truncated_ms").alias("truncated_ms"))


def filter_after_truncate(events: DataFrame, truncates: DataFrame) -> DataFrame:
    """Keep the changes committed after their table's truncate, if it has one.

    ``truncates`` should be materialized.
    """
    return (
        events.filter(F.col(KEY).isNotNull())
        .join(broadcast_if_small(truncates), list(TABLE), "left")
        .filter(F.coalesce(F.col("commit_ms") > F.col("truncated_ms"), F.lit(True)))
        .drop("truncated_ms")
    )


def filter_live_rows(changes: DataFrame) -> DataFrame:
    """Return the rows whose latest change is not a delete."""
    committed_at = from_millis(F.col("commit_ms")).alias("committed_at")
    return changes.filter(F.col("change_type") != DELETE).select(
        *ROW_KEY, VERSION, committed_at, "row_json"
    )
