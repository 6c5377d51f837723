"""Data quality checks for warehouse tables: profiling, referential integrity and reconciliation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import quoted
from landfall.functions.json_text import parse_fields, drop_null_fields
from landfall.functions.routing import DELETE, INSERT, UPDATE
from landfall.functions.table_columns import get_source_fields
from landfall.operators.merge import KEY, VERSION


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact column statistics for string-only tables, scanning each table once."""
    cells = reduce(
        DataFrame.unionByName, (_unpivot(name, df) for name, df in tables.items())
    )
    value_counts = cells.groupBy("tbl_name", "col_name", "value").agg(
        F.sum("weight").alias("weight")
    )
    value = F.col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight")).otherwise(0))

    return value_counts.groupBy("tbl_name", "col_name").agg(
        F.sum("weight").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value == "").alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def _unpivot(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot a table, adding a zero-weight row per column so empty tables are still profiled."""
    field_names = get_source_fields(df.schema)
    value_columns = [
        F.col(quoted(column)).alias(name)
        for column, name in zip(df.columns, field_names)
    ]
    cells = df.unpivot([], value_columns, "col_name", "value")
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(field_names)).alias("col_name"), F.lit(0).alias("weight")
    )
    return (
        cells.withColumn("weight", F.lit(1))
        .unionByName(placeholders, allowMissingColumns=True)
        .withColumn("tbl_name", F.lit(table_name))
    )


def find_dangling_references(
    df: DataFrame, referenced_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign key values that have no matching id in the referenced table.

    Returns each ``ref_column`` and ``missing_id`` with counts of the rows and distinct ids using it.
    """
    references = (
        df.unpivot(KEY, list(referenced_tables), "ref_column", "missing_id")
        .filter(F.col("missing_id").isNotNull())
        .groupBy("ref_column", "missing_id")
        .agg(F.count("*").alias("row_count"), F.count_distinct(KEY).alias("id_count"))
    )
    id_dfs = (
        table.select(F.lit(name).alias("ref_column"), F.col(KEY).alias("missing_id"))
        for name, table in referenced_tables.items()
    )
    existing_ids = reduce(DataFrame.unionByName, id_dfs).distinct()
    return references.join(existing_ids, ["ref_column", "missing_id"], "left_anti")


def compare_with_export(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Compare each id's stored rows with its single ``exported`` row, both as strings.

    ``differing`` lists the columns where any stored row differs, and is null for ids present on only
    one side. All rows for an id match the export if and only if each column's min and max do, so
    they are aggregated to those values before the join.
    """
    compared_columns = [
        name for name in stored.columns if name != KEY and name in export.columns
    ]

    def get_min_max(name: str) -> Column:
        # Wrap the value in a struct so that min and max don't skip nulls.
        wrapped = F.struct(F.col(quoted(name)).alias("value"))
        return F.array(F.min(wrapped)["value"], F.max(wrapped)["value"]).alias(name)

    def get_name_if_different(name: str) -> Column:
        exported = F.array_repeat(F.col("exported")[name], 2)
        return F.when(F.col("extremes")[name] != exported, name)

    summaries = stored.groupBy(KEY).agg(
        F.count("*").alias("stored_rows"),
        F.struct(*map(get_min_max, compared_columns)).alias("extremes"),
    )
    on_both_sides = F.col("extremes").isNotNull() & F.col("exported").isNotNull()
    differing_columns = F.array_compact(
        F.array(*map(get_name_if_different, compared_columns))
    )
    return summaries.join(
        export.select(KEY, F.struct("*").alias("exported")), KEY, "full"
    ).select(
        KEY,
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        "exported",
        F.when(on_both_sides, differing_columns).alias("differing"),
    )


def reconcile(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Return the ids that are ``missing``, ``extra``, ``different`` or ``repeated`` in a table."""
    finding = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("exported").isNull(), "extra")
        .when(F.array_size("differing") > 0, "different")
        .when(F.col("stored_rows") > 1, "repeated")
    )
    differing_columns = F.array_join("differing", ",").alias("differing_columns")
    return (
        compare_with_export(stored, export)
        .select(KEY, finding.alias("finding"), "stored_rows", differing_columns)
        .filter(F.col("finding").isNotNull())
    )


def derive_change_messages(
    stored: DataFrame, export: DataFrame, database: str, table: str
) -> DataFrame:
    """Generate the CDC messages, one per changed id, that sync a stored table with an export."""
    change_type = (
        F.when(F.col("stored_rows") == 0, INSERT)
        .when(F.col("exported").isNull(), DELETE)
        .when(F.array_size("differing") > 0, UPDATE)
    )

    def build_envelope(row: Column) -> Column:
        fields = F.struct(
            F.lit(database).alias("database"),
            F.lit(table).alias("table"),
            F.col("change_type").alias("type"),
            F.array(row).alias("data"),
        )
        return F.to_json(fields, {"ignoreNullFields": "false"})

    message = F.when(
        F.col("change_type") == DELETE, build_envelope(F.struct(KEY))
    ).otherwise(build_envelope(F.col("exported")))
    return (
        compare_with_export(stored.filter(F.col(KEY).isNotNull()), export)
        .withColumn("change_type", change_type)
        .filter(F.col("change_type").isNotNull())
        .select(
            KEY, "change_type", f"exported.{VERSION}", message.alias("message_json")
        )
    )


def compare_checksums(sent: DataFrame, landed: DataFrame, by: str) -> DataFrame:
    """Check, per value of ``by``, whether two tables contain the same rows, including duplicates.

    Each side is aggregated to a count and a sum of row hashes to avoid shuffling full rows.
    """
    row_hash = F.xxhash64(F.to_json(F.struct(*sent.columns))).cast("decimal(20,0)")
    hashed_dfs = (
        df.select(by, F.lit(sign).alias("sign"), row_hash.alias("row_hash"))
        for df, sign in ((sent, 1), (landed, -1))
    )
    sign = F.col("sign")
    return (
        reduce(DataFrame.unionByName, hashed_dfs)
        .groupBy(by)
        .agg(
            F.count_if(sign > 0).alias("sent_rows"),
            F.count_if(sign < 0).alias("landed_rows"),
            (F.sum(sign * F.col("row_hash")) == 0).alias("is_intact"),
        )
    )


def count_discrepancies(sent: DataFrame, landed: DataFrame) -> DataFrame:
    """Count the missing, duplicated and unexpected ``row_json`` values per ``stage_key``.

    Fields are compared as strings, treating null and absent fields as equal. A row that is not a
    JSON object matches nothing. Only digests are shuffled, and duplicates are pre-aggregated.
    """
    entries = F.map_entries(drop_null_fields(parse_fields(F.col("row_json"))))
    digest = F.unhex(F.sha2(F.to_json(F.sort_array(entries)), 256)).alias("digest")
    hashed_dfs = [
        df.select(digest, "stage_key", F.lit(is_sent).alias("is_sent"))
        for df, is_sent in ((sent, True), (landed, False))
    ]
    digest_counts = (
        reduce(DataFrame.unionByName, hashed_dfs)
        .groupBy("digest", "stage_key")
        .agg(
            F.count_if("is_sent").alias("expected"),
            F.count_if(~F.col("is_sent")).alias("landed"),
        )
    )
    expected = F.col("expected")
    count_diff = F.col("landed") - F.col("expected")
    counts = {
        "expected_count": expected,
        "landed_count": F.col("landed"),
        "lost_count": F.when(count_diff < 0, -count_diff).otherwise(0),
        "doubled_count": F.when(
            (count_diff > 0) & (expected > 0), count_diff
        ).otherwise(0),
        "unknown_count": F.when(expected == 0, count_diff).otherwise(0),
    }
    return digest_counts.groupBy("stage_key").agg(
        *(F.sum(count).alias(name) for name, count in counts.items()),
        F.every(count_diff == 0).alias("is_intact"),
    )
