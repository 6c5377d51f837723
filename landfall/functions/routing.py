"""Route CDC records by database, table and change type.

The expressions read the columns ``db_name``, ``tbl_name`` and ``change_type``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Change types in the CDC feed.
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
TRUNCATE = "TRUNCATE"
ROW_CHANGE_TYPES = (INSERT, UPDATE, DELETE)

# Staging directories are named key=<database>-<table>-<type>, with "none" for a missing name.
FOLDER_PREFIX = "key="
KEY_SEPARATOR = "-"
MISSING_NAME = "none"
FILE_SUFFIX = ".txt"

TABLE_PREFIX = "ods_"
ERROR_DESTINATION = "error"

# Routing actions for a change record.
APPEND = "append"
MERGE = "merge"
QUARANTINE = "quarantine"


def fill_missing_name(name: Column) -> Column:
    """Replace a null or empty name with the ``MISSING_NAME`` placeholder."""
    return F.when(name != "", name).otherwise(MISSING_NAME)


def stage_key() -> Column:
    """Concatenate database, table and change type into a staging key."""
    separator = F.lit(KEY_SEPARATOR)
    return F.concat("db_name", separator, "tbl_name", separator, "change_type")


def split_stage_key(key: Column) -> dict[str, Column]:
    """Recover database, table and change type when only the staging key is available.

    A key without exactly three parts is ambiguous, so all three values become ``MISSING_NAME``.
    """
    parts = F.split(key, KEY_SEPARATOR)
    return {
        name: fill_missing_name(F.when(F.size(parts) == 3, F.get(parts, index)))
        for index, name in enumerate(["db_name", "tbl_name", "change_type"])
    }


def is_source_in(sources: Sequence[tuple[str, str]]) -> Column:
    """Check whether the row's (database, table) pair is in ``sources``."""
    return F.array("db_name", "tbl_name").isin(
        [F.lit(list(source)) for source in sources]
    )


def has_target() -> Column:
    """Check whether both the database and table names are present."""
    return (F.col("db_name") != MISSING_NAME) & (F.col("tbl_name") != MISSING_NAME)


def target_table(prefix: str = TABLE_PREFIX) -> Column:
    """Return the warehouse table name ``<prefix><database>.<table>``, or null without a target."""
    return F.when(
        has_target(), F.concat(F.lit(prefix), "db_name", F.lit("."), "tbl_name")
    )


def choose_action(merge_updates: bool) -> Column:
    """Choose append, merge or quarantine. Merging updates is opt-in; deletes are never merged."""
    change_type = F.when(has_target(), F.col("change_type"))
    return (
        F.when(change_type == INSERT, APPEND)
        .when((change_type == UPDATE) & F.lit(merge_updates), MERGE)
        .otherwise(QUARANTINE)
    )


def build_stage_key(source: tuple[str, str], change_type: str) -> str:
    """Build the staging key for a (database, table) pair and a change type."""
    return KEY_SEPARATOR.join([*source, change_type])
