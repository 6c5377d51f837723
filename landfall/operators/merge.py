"""Deduplicate rows by key and merge them into a stored table.

Either side may be heavily skewed toward a single key. Changes are therefore deduplicated by
aggregation, which reduces a hot key within each task before the shuffle. Stored rows only appear on
the left side of left and anti joins, where adaptive query execution can split a hot key.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from landfall.functions.columns import prepend_key_hash, quoted
from landfall.functions.routing import DELETE
from landfall.functions.typed_text import to_text
from landfall.operators.screening import PrefilterResult, screen
from landfall.runtime import is_broadcastable, materialize

# Primary key and version columns of a source row.
KEY = "id"
VERSION = "updatetime"


class Identity(NamedTuple):
    """Key and version column names of a merge target. The key may be composite."""

    keys: tuple[str, ...] = (KEY,)
    version: str = VERSION


USUAL_IDENTITY = Identity()
MERGE_KEY = "_merge_key"


def build_merge_key(key_parts: Sequence[Column]) -> Column:
    """Combine string key columns into a collision-free merge key; null if any part is null."""
    key_array = F.array(*key_parts)
    composite_key = F.when(F.forall(key_array, F.isnotnull), F.to_json(key_array))
    return (key_parts[0] if len(key_parts) == 1 else composite_key).alias(MERGE_KEY)


def with_merge_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        MERGE_KEY, build_merge_key([F.col(quoted(name)) for name in key_cols])
    )


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key, ordered by ``order_cols`` with nulls first.

    Null keys form one group. The remaining columns break ties, so the result is deterministic
    across task retries. ``extra_aggs`` are additional aggregates computed per key.
    """
    return _pick_row_per_key(df, key_cols, order_cols, F.max, extra_aggs)


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Like :func:`last_per_key`, but return the first row per key."""
    return _pick_row_per_key(df, key_cols, order_cols, F.min, extra_aggs)


def _pick_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    other_cols = [
        quoted(name) for name in df.columns if name not in (*key_cols, *order_cols)
    ]
    row = agg_func(F.struct(*order_cols, *other_cols)).alias("_row")
    aggregated = df.groupBy(*prepend_key_hash(*key_cols)).agg(row, *extra_aggs)
    extra_agg_cols = aggregated.drop("_hash", *key_cols, "_row").columns
    return aggregated.select("*", "_row.*").select(
        *map(quoted, df.columns), *extra_agg_cols
    )


def get_unmatched_rows(
    stored: DataFrame, incoming: DataFrame, key: str = KEY
) -> DataFrame:
    """Return the stored rows whose key is not in ``incoming``. Null keys never match.

    Throughout this module, ``incoming`` holds one row per key and should be materialized, for
    example with :func:`landfall.runtime.materialize`.
    """
    (candidates, unmatched), incoming_keys = _prepare_join(stored, incoming, key)
    return unmatched.unionByName(candidates.join(incoming_keys, key, "left_anti"))


def get_matched_rows(
    stored: DataFrame, incoming: DataFrame, key: str = KEY
) -> DataFrame:
    """Return the stored rows with a matching key; the complement of :func:`get_unmatched_rows`."""
    (candidates, _), incoming_keys = _prepare_join(stored, incoming, key)
    return candidates.join(incoming_keys, key, "left_semi").select(
        *map(quoted, stored.columns)
    )


def _prepare_join(
    stored: DataFrame, incoming: DataFrame, key: str
) -> tuple[PrefilterResult, DataFrame]:
    """Broadcast the join keys if small enough, or prefilter ``stored`` to minimize the shuffle."""
    incoming_keys = incoming.select(key)
    if is_broadcastable(incoming):
        return PrefilterResult(suspect=stored, clear=stored.limit(0)), F.broadcast(
            incoming_keys
        )
    return screen(stored, incoming, [key]), incoming_keys


def _matched_keys(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    # If the incoming rows can be broadcast, Spark joins first and shuffles only the matching keys.
    return stored.select(key).distinct().join(incoming, key, "left_semi")


def upsert(stored: DataFrame, incoming: DataFrame, key: str = KEY) -> DataFrame:
    """Insert each incoming row, replacing all stored rows with its key. Columns match by name."""
    return get_unmatched_rows(stored, incoming, key).unionByName(
        incoming, allowMissingColumns=True
    )


def apply_changes(stored: DataFrame, incoming: DataFrame, key: str = KEY) -> DataFrame:
    """Delete the keys whose incoming ``change_type`` is DELETE and upsert the remaining rows."""
    upserts = incoming.filter(F.col("change_type") != DELETE).select(
        *map(quoted, stored.columns)
    )
    return get_unmatched_rows(stored, incoming, key).unionByName(upserts)


def preview_upsert(stored: DataFrame, incoming: DataFrame, key: str = KEY) -> DataFrame:
    """Return the :func:`upsert` result with each row's ``outcome``: kept, replaced or inserted."""
    matched_keys = _matched_keys(stored, incoming, key).withColumn(
        "outcome", F.lit("replaced")
    )
    upserts = incoming.join(matched_keys, key, "left").fillna({"outcome": "inserted"})
    unchanged = get_unmatched_rows(stored, incoming, key).withColumn(
        "outcome", F.lit("kept")
    )
    return unchanged.unionByName(upserts)


def join_old_and_new(
    stored: DataFrame, incoming: DataFrame, how: str, key: str = KEY
) -> DataFrame:
    """Join stored and incoming rows, returning them as the structs ``old`` and ``new``.

    ``how`` is ``inner`` or ``full``. Spark cannot split a hot key in a full outer join, so ``full``
    is implemented as a left join unioned with the unmatched incoming rows.
    """
    old = stored.select(key, F.struct("*").alias("old"))
    new = incoming.select(key, F.struct("*").alias("new"))
    if how != "full":
        return old.join(new, key, how)
    unmatched = new.join(_matched_keys(stored, incoming, key), key, "left_anti")
    return old.join(new, key, "left").unionByName(unmatched, allowMissingColumns=True)


def prefer_newer(older: DataFrame, newer: DataFrame, key: str = KEY) -> DataFrame:
    """Coalesce two copies of a table column by column, preferring non-null values from ``newer``.

    Keys must be unique in ``newer``. ``found_in`` indicates whether a row exists in ``both``
    copies, or only in the ``old`` or the ``new`` one.
    """
    old, new = F.col("old"), F.col("new")
    found_in = F.when(new.isNull(), "old").when(old.isNull(), "new").otherwise("both")
    return join_old_and_new(older, newer, "full", key).select(
        *(F.coalesce(new[name], old[name]).alias(name) for name in older.columns),
        found_in.alias("found_in"),
    )


def apply_partial_updates(
    stored: DataFrame, updates: DataFrame, order_cols: Sequence[str], key: str = KEY
) -> DataFrame:
    """Merge updates whose ``fields`` map may contain only a subset of the columns.

    Each column takes its value, even if null, from the key's latest update that includes it.
    Columns absent from every update keep their stored value.
    """

    def get_latest_update(name: str) -> Column:
        update = F.struct(*order_cols, F.col("fields")[name].alias("_value"))
        latest = F.max(F.when(F.map_contains_key("fields", name), update))
        return F.when(
            latest.isNotNull(), F.struct(latest["_value"].alias("value"))
        ).alias(name)

    def patch_column(name: str) -> Column:
        update = F.col("new")[name]
        return F.when(update.isNotNull(), update["value"]).otherwise(F.col("old")[name])

    patches = (
        updates.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*(get_latest_update(name) for name in stored.columns if name != key))
    )
    return join_old_and_new(stored, materialize(patches), "full", key).select(
        *(
            key if name == key else patch_column(name).alias(name)
            for name in stored.columns
        )
    )


def deduplicate(stored: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """Keep the latest row per key, with the key's row count in ``copies``.

    All rows with a null key are retained.
    """
    has_key = F.col(key).isNotNull()
    latest = last_per_key(
        stored.filter(has_key), [key], [version], F.count("*").alias("copies")
    )
    return latest.unionByName(stored.filter(~has_key).withColumn("copies", F.lit(1)))


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Convert non-string columns to the string format used by the change feed."""
    non_string_fields = (field for field in df.schema if field.dataType != StringType())
    return df.withColumns(
        {
            field.name: to_text(F.col(quoted(field.name)), field.dataType)
            for field in non_string_fields
        }
    )


def export_as_text(export: DataFrame) -> DataFrame:
    """Convert a typed source table export to the all-string schema of a warehouse table."""
    return cast_to_strings(export.drop("exported_at"))
