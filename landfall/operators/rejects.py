"""Route decoded messages and report why a message or row is rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import routing
from landfall.functions.json_text import is_object
from landfall.operators.envelopes import (
    CHANGE_ID_COLUMNS,
    TABLE,
    decode_as_json,
    has_unreadable_rows,
    row_count,
)

# Staging folder for anything that is not a change row. Regular staging keys contain two hyphens,
# so they cannot collide with this name.
UNREADABLE = "unreadable"


def explode_elements(messages: DataFrame) -> DataFrame:
    """Decode each message into one row per ``data`` element, or a single row if it has none.

    ``row_json`` holds the element's JSON, and ``defect`` is null for a valid change row. When
    ``row_pos`` is null, ``whole_message`` holds the raw message bytes.
    """
    has_elements = F.coalesce(F.array_size("data"), F.lit(0)) > 0
    message_defect = (
        F.when(~F.col("well_formed"), "malformed")
        .when(has_unreadable_rows(), "bad_data")
        .when(~has_elements, "no_data")
    )
    element = F.col("row_json")
    element_defect = F.when(element.isNull(), "null_row").when(
        ~is_object(element), "bad_row"
    )
    return (
        decode_as_json(messages)
        .withColumn("defect", message_defect)
        .withColumn("whole_message", F.when(~has_elements, F.col("msg_value")))
        .select("*", F.posexplode_outer("data").alias("row_pos", "row_json"))
        .withColumn("defect", F.coalesce("defect", element_defect))
        .drop("msg_value", "data")
    )


def to_staging_lines(elements: DataFrame) -> DataFrame:
    """Add the ``line_text`` to stage for each row returned by :func:`explode_elements`.

    Valid change rows are staged as is. Everything else is routed to the ``unreadable`` staging key
    as a JSON line with its change ID, defect and Base64-encoded bytes.
    """
    is_valid = F.col("defect").isNull()
    error_record = F.struct(*CHANGE_ID_COLUMNS, "stage_key", "defect", _content())
    return elements.withColumns(
        {
            "stage_key": F.when(is_valid, F.col("stage_key")).otherwise(UNREADABLE),
            "line_text": F.when(is_valid, F.col("row_json")).otherwise(
                F.to_json(error_record)
            ),
        }
    )


def _content() -> Column:
    return F.coalesce("whole_message", F.col("row_json").cast("binary")).alias(
        "content"
    )


def find_rejects(messages: DataFrame) -> DataFrame:
    """Return every message or element that cannot be appended or merged, with its reject reason."""
    reason = F.coalesce(
        "defect",
        F.when(~routing.has_target(), "no_target"),
        F.when(
            routing.choose_action(merge_updates=True) == routing.QUARANTINE,
            "unsupported_type",
        ),
    )
    return (
        explode_elements(messages)
        .select(
            *CHANGE_ID_COLUMNS,
            reason.alias("reason"),
            "msg_time",
            "stage_key",
            _content(),
        )
        .filter(F.col("reason").isNotNull())
    )


def summarize_routes(
    envelopes: DataFrame, prefix: str = routing.TABLE_PREFIX
) -> DataFrame:
    """Count change rows by database, table and change type, with their target table and actions."""
    return (
        envelopes.groupBy(*TABLE, "change_type")
        .agg(F.sum(row_count()).alias("row_count"))
        .filter(F.col("row_count") > 0)
        .select(
            *TABLE,
            "change_type",
            routing.target_table(prefix).alias("target_table"),
            routing.choose_action(merge_updates=False).alias("default_action"),
            routing.choose_action(merge_updates=True).alias("action_with_updates"),
            "row_count",
        )
    )
