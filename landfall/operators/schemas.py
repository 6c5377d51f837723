"""Schema inference, and row validation against the declared columns of the source tables.

The ``catalog`` arguments have one row per declared column: ``db_name``, ``tbl_name``, ``col_name``,
``col_no``, ``col_type``, ``max_length`` and ``is_required``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, TimestampNTZType

from landfall.functions.json_text import deduplicate_entries, infer_field_types
from landfall.functions.routing import INSERT
from landfall.functions.typed_text import from_text, is_decimal
from landfall.operators.envelopes import TABLE
from landfall.runtime import broadcast_if_small, materialize

_PROPOSED_TYPES = ("bigint", "decimal", "datetime")


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the top-level field types of each folder from all lines that are JSON objects.

    A mix of integers and floating-point numbers widens to ``double``. Any other mix falls back to
    ``string``, as does a field that is always null.
    """
    json_type = F.col("kind")
    json_types = F.collect_set(F.when(json_type != "null", json_type))
    field_type = (
        F.when(F.size(json_types) == 1, F.get(json_types, 0))
        .when(F.sort_array(json_types) == F.lit(["double", "long"]), "double")
        .otherwise("string")
    )
    return (
        lines.select("stage_key", F.inline(infer_field_types(F.col("line_text"))))
        .groupBy("stage_key", "field_name", "kind")
        .count()
        .groupBy("stage_key", "field_name")
        .agg(
            field_type.alias("field_type"),
            F.sum("count").alias("present_count"),
            F.sum(F.when(json_type == "null", F.col("count")).otherwise(0)).alias(
                "null_count"
            ),
        )
    )


def propose_types(inserts: DataFrame, min_percent: int) -> DataFrame:
    """Propose a column definition for every field of each table, based on its inserted values.

    ``col_type`` is the first of bigint, decimal, datetime and varchar that at least ``min_percent``
    of the non-null values can be cast to, and ``misfit_count`` counts the rest. Integers map to
    bigint however small the observed values are. ``is_required`` is true for a field that is
    non-null in every row.
    """
    value = F.col("value")
    field_stats = _aggregate_by_field(
        _entries(inserts, "fields"),
        F.count(value).alias("filled_count"),
        F.max(F.length(value)).alias("longest"),
        *(
            F.count_if(_is_castable(value, F.lit(name))).alias(name)
            for name in _PROPOSED_TYPES
        ),
    )
    n_values = F.col("filled_count")

    def propose_type(name: str, n_valid: Column) -> Column:
        result = F.struct(
            F.lit(name).alias("col_type"), (n_values - n_valid).alias("misfit_count")
        )
        return F.when((n_valid > 0) & (100 * n_valid >= min_percent * n_values), result)

    proposal = F.coalesce(
        *(propose_type(name, F.col(name)) for name in _PROPOSED_TYPES)
    )
    return field_stats.select(
        *TABLE,
        "col_name",
        F.coalesce(proposal["col_type"], F.lit("varchar")).alias("col_type"),
        F.when(proposal.isNull(), F.col("longest")).alias("max_length"),
        (n_values == F.col("row_count")).alias("is_required"),
        F.coalesce(proposal["misfit_count"], F.lit(0)).alias("misfit_count"),
    )


def find_version_candidates(updates: DataFrame) -> DataFrame:
    """Count the updates that increased and decreased each field in ``old_fields``.

    Numbers are compared numerically and everything else as strings. Among a table's fields with at
    most one decrease per hundred increases, ``is_version`` marks the one that increases most often.
    It need not increase with every update, since a hot row can change many times a second.
    """
    old = F.col("value")
    new = F.col("fields")[F.col("col_name")]
    delta = new.try_cast("double") - old.try_cast("double")
    direction = (
        F.when(is_decimal(old) & is_decimal(new), F.signum(delta))
        .when(new > old, 1)
        .when(new < old, -1)
    )
    old_entries = _entries(
        updates.filter(F.col("old_fields").isNotNull()), "old_fields"
    )
    field_stats = _aggregate_by_field(
        old_entries.withColumn("step", direction),
        F.count_if(F.col("step") > 0).alias("raised_count"),
        F.count_if(F.col("step") < 0).alias("lowered_count"),
    )
    increases = F.col("raised_count")
    version_score = F.when(
        100 * F.col("lowered_count") <= increases, increases
    ).otherwise(0)
    is_best = version_score == F.max(version_score).over(Window.partitionBy(*TABLE))
    return field_stats.withColumnRenamed("row_count", "update_count").withColumn(
        "is_version", is_best & (version_score > 0)
    )


def _entries(df: DataFrame, map_col: str) -> DataFrame:
    """Explode a map into ``col_name`` and ``value``, keeping one row for a null or empty map."""
    entries = F.posexplode_outer(deduplicate_entries(F.col(map_col))).alias(
        "place", "entry"
    )
    return df.select("*", entries).withColumns(
        {"col_name": F.col("entry.key"), "value": F.col("entry.value")}
    )


def _aggregate_by_field(entries: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate :func:`_entries` by field, and add each table's ``row_count`` in the same pass."""
    source_row_count = F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("row_count")
    return (
        entries.groupBy(*TABLE, "col_name")
        .agg(source_row_count, *aggregates)
        .withColumn("row_count", F.sum("row_count").over(Window.partitionBy(*TABLE)))
        .filter(F.col("col_name").isNotNull())
    )


def group_declared_columns(catalog: DataFrame) -> DataFrame:
    """Collect each table's columns into the ``declared`` array, sorted by position."""
    column = F.struct("col_no", "col_name", "col_type", "max_length", "is_required")
    return catalog.groupBy(*TABLE).agg(
        F.sort_array(F.collect_list(column)).alias("declared")
    )


def find_drift(inserts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Detect schema drift: fields that are ``added`` or ``missing`` relative to the catalog.

    Rows are pre-aggregated by their list of field names, so each list is joined only once.
    """
    observed_schemas = inserts.groupBy(*TABLE, F.map_keys("fields").alias("names")).agg(
        F.count("*").alias("row_count"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )
    declared = F.coalesce("declared.col_name", F.array())
    drifted_fields = F.concat(
        F.array_except("names", declared), F.array_except(declared, "names")
    )
    drift_type = (
        F.when(F.col("declared").isNull(), "unknown_table")
        .when(F.array_contains(declared, F.col("field_name")), "missing")
        .otherwise("added")
    )
    return (
        observed_schemas.join(group_declared_columns(catalog), list(TABLE), "left")
        .withColumn("field_name", F.explode(drifted_fields))
        .groupBy(*TABLE, "field_name", drift_type.alias("drift"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def validate(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each change row's ``violations``: structs of col_name, violation and field_value.

    Each column reports its first failed check, in the order ``required``, ``length``, ``type``. An
    update may omit a required field. Rows of undeclared tables have no violations.
    """

    def check_column(column: Column, value: Column) -> Column:
        name = column["col_name"]
        is_set = (F.col("change_type") == INSERT) | F.array_contains(
            F.map_keys("fields"), name
        )
        violation = (
            F.when(value.isNull(), F.when(column["is_required"] & is_set, "required"))
            .when(column["max_length"] < F.length(value), "length")
            .when(~_is_castable(value, column["col_type"]), "type")
        )
        return F.struct(
            name.alias("col_name"),
            violation.alias("violation"),
            value.alias("field_value"),
        )

    values = F.transform("declared", lambda column: F.col("fields")[column["col_name"]])
    checks = F.zip_with("declared", values, check_column)
    violations = F.filter(checks, lambda check: check["violation"].isNotNull())
    declared = broadcast_if_small(materialize(group_declared_columns(catalog)))
    return (
        changes.join(declared, list(TABLE), "left")
        .withColumn(
            "violations", F.coalesce(F.when(F.col("is_named"), violations), F.array())
        )
        .drop("declared")
    )


def _is_castable(value: Column, col_type: Column) -> Column:
    return (
        F.when(col_type == "bigint", from_text(value, LongType()).isNotNull())
        .when(col_type == "int", from_text(value, IntegerType()).isNotNull())
        .when(col_type == "datetime", from_text(value, TimestampNTZType()).isNotNull())
        .when(col_type == "decimal", is_decimal(value))
        .otherwise(True)
    )


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast string columns to the given types; invalid values become null.

    ``bad_columns`` lists the columns that failed to cast. If any did, ``original`` holds the raw
    row.
    """
    typed_df = df.select(
        *(
            from_text(F.col(name), types[name]).alias(name) if name in types else name
            for name in df.columns
        ),
        F.struct("*").alias("original"),
    )
    original = F.col("original")
    failed_columns = [
        F.when(F.col(name).isNull() & original[name].isNotNull(), name)
        for name in df.columns
    ]
    return typed_df.withColumn(
        "bad_columns", F.concat_ws(",", *failed_columns)
    ).withColumn("original", F.when(F.col("bad_columns") != "", original))
