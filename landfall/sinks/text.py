"""Write ``line_text`` values as text files that round-trip unchanged.

Readers treat a byte-order mark (BOM) at the start of a file as an encoding signature and strip it.
If a file's first line starts with a BOM, an extra BOM is prepended to preserve it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.location import Location

_BOM = "﻿"
_SALT_BUCKETS = 4


def escape_leading_bom(is_first_line: Column) -> Column:
    line = F.col("line_text")
    return F.when(
        is_first_line & line.startswith(_BOM), F.concat(F.lit(_BOM), line)
    ).otherwise(line)


def write_lines(lines: DataFrame, target: Location) -> None:
    """Write a single string column to a new directory of text files; fail if it already exists."""
    # The lower 33 bits of this ID are the row index within the partition.
    numbered_df = lines.toDF("line_text").withColumn(
        "number", F.monotonically_increasing_id()
    )
    writer = numbered_df.select(escape_leading_bom(F.col("number") % 2**33 == 0)).write
    with target.drafting_new() as temp_dir:
        writer.option("maxRecordsPerFile", 0).text(temp_dir.path)


def write_partitioned_lines(
    lines: DataFrame, target: Location, may_have_marks: bool
) -> None:
    """Write lines as text files, partitioned by every column except ``line_text``.

    Lines are rebalanced by partition columns; otherwise every task would write a file to every
    partition. Salting spreads a partition over a few tasks, and Spark splits large ones further.
    With ``may_have_marks``, the input is scanned again to write BOM-prefixed lines separately.
    """
    partition_columns = [name for name in lines.columns if name != "line_text"]
    non_bom_df = exclude_bom_lines(lines) if may_have_marks else lines
    salted_df = non_bom_df.withColumn(
        "salt", F.pmod(F.xxhash64("line_text"), _SALT_BUCKETS)
    )
    output_df = salted_df.hint("rebalance", *partition_columns, "salt").drop("salt")
    if may_have_marks:
        output_df = output_df.unionByName(isolate_bom_lines(lines))
    output_df.write.option("maxRecordsPerFile", 0).partitionBy(*partition_columns).text(
        target.path
    )


def isolate_bom_lines(lines: DataFrame) -> DataFrame:
    """Group the rare BOM-prefixed lines into one file per partition, escaping its first line."""
    partition_columns = [name for name in lines.columns if name != "line_text"]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_columns).orderBy("line_text")
    )
    return lines.filter(F.col("line_text").startswith(_BOM)).withColumn(
        "line_text", escape_leading_bom(row_number == 1)
    )


def exclude_bom_lines(lines: DataFrame) -> DataFrame:
    """Filter out BOM-prefixed lines, which are handled by :func:`isolate_bom_lines`."""
    return lines.filter(~F.col("line_text").startswith(_BOM))
