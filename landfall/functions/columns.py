"""Helpers for quoting column names, building grouping keys and avoiding repeated evaluation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote an identifier so that dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def prepend_key_hash(*keys: Column | str) -> list[Column | str]:
    """Prepend a hash of the grouping keys to speed up sorting without changing the groups.

    Spark sorts for window functions and for struct or string aggregates. The sort is only fast when
    the first key's 8-byte prefixes differ, and database names and envelopes share a common prefix.
    """
    return [F.xxhash64(*keys).alias("_hash"), *keys]


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often ``func`` references it."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that blocks predicate pushdown, so downstream filters don't recompute it.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse the same JSON once per reference. It never pushes a filter below a generator (here
    ``explode``) whose output the filter references.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
