"""Primary keys declared in the ``pkNames`` field of the feed's envelopes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import with_column_no_pushdown
from landfall.functions.json_text import extract_text_fields
from landfall.functions.routing import INSERT, UPDATE
from landfall.operators.envelopes import COMMIT_ORDER, TABLE, parse_declared_key, decode
from landfall.operators.merge import MERGE_KEY, VERSION, last_per_key
from landfall.operators.rejects import explode_elements, to_staging_lines
from landfall.runtime import broadcast_if_small


def get_latest_declared_keys(messages: DataFrame) -> DataFrame:
    """Return the latest declared ``key_fields`` for each named table, by commit order."""
    order_by = COMMIT_ORDER[:-1]
    declared = with_column_no_pushdown(
        decode(messages).filter("is_named"), "key_fields", parse_declared_key()
    )
    valid_keys = declared.select(*TABLE, *order_by, "key_fields").dropna(
        subset="key_fields"
    )
    return last_per_key(valid_keys, TABLE, order_by).drop(*order_by)


def build_keyed_lines(messages: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all staging lines with their ``version`` and, if mergeable, a ``MERGE_KEY``.

    An insert or update is mergeable if its table appears in the materialized table ``keys`` and
    none of its key fields is null.
    """
    is_upsert = (
        F.col("defect").isNull()
        & F.col("is_named")
        & F.col("change_type").isin(INSERT, UPDATE)
    )
    lines = to_staging_lines(explode_elements(messages)).join(
        broadcast_if_small(keys), list(TABLE), "left"
    )
    fields = F.when(
        is_upsert & F.col("key_fields").isNotNull(),
        extract_text_fields(F.col("row_json")),
    )
    key_values = F.transform("key_fields", lambda name: F.col("fields")[name])
    return with_column_no_pushdown(lines, "fields", fields).select(
        *keys.drop("key_fields").columns,
        *COMMIT_ORDER,
        "stage_key",
        "line_text",
        F.when(F.forall(key_values, F.isnotnull), F.to_json(key_values)).alias(
            MERGE_KEY
        ),
        F.col("fields")[VERSION].alias("version"),
    )
