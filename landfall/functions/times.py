"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def nullify_invalid_millis(millis: Column) -> Column:
    """Replace epoch milliseconds outside the years 1970 to 9999 with null."""
    return F.when(millis.between(0, _MAX_EPOCH_MILLIS), millis)


def from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp."""
    return F.expr(_EPOCH) + millis * F.expr("INTERVAL '0.001' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, as a decimal."""
    return (end - start).cast("decimal(20,6)")


def to_millis(timestamp: Column) -> Column:
    """Convert a UTC timestamp to epoch milliseconds, rounding down."""
    return F.floor(seconds_between(F.expr(_EPOCH), timestamp) * 1000).cast("bigint")


def add_hours(date: Column, hours: Column) -> Column:
    """Return the timestamp ``hours`` hours after the start of ``date``."""
    return date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(timestamp.cast("date"), F.hour(timestamp))
