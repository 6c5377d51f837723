"""Quarantine rejected messages and rows."""

from pyspark.sql import DataFrame

from landfall.operators.envelopes import MESSAGE_ID_COLUMNS
from landfall.operators.rejects import find_rejects
from landfall.runtime import materialize
from landfall.sinks.tables import BatchTable


def quarantine(messages: DataFrame, table: BatchTable) -> None:
    """Append rejected records to the table, skipping messages that are already quarantined."""
    rejects_df = find_rejects(messages)
    if table.numbers():
        existing_ids_df = materialize(
            table.read().select(*MESSAGE_ID_COLUMNS).distinct()
        )
        rejects_df = rejects_df.join(
            existing_ids_df, list(MESSAGE_ID_COLUMNS), "left_anti"
        )
    table.append(rejects_df)
