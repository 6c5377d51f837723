"""Strict conversion between typed values and their string representation in the CDC feed.

Spark's casts trim whitespace, drop fractional precision and accept partial dates. These conversions
accept only the exact format and return null for anything else.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, TimestampNTZType

# Accepted formats for integers, decimals and timestamps (yyyy-MM-dd HH:mm:ss).
_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_DATETIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return _INTEGER_PATTERN
    if isinstance(data_type, TimestampNTZType):
        return _DATETIME_PATTERN
    if isinstance(data_type, DecimalType):
        integer_part = rf"-?[0-9]{{1,{max(1, data_type.precision - data_type.scale)}}}"
        return integer_part + (
            rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
    raise ValueError(f"no text form is defined for {data_type.simpleString()}")


def from_text(text: Column, data_type: DataType) -> Column:
    """Parse text as an integer, decimal or timestamp; null unless it fits the type exactly."""
    return F.when(
        _matches_pattern(text, _get_type_pattern(data_type)), text.try_cast(data_type)
    )


def is_decimal(text: Column) -> Column:
    """Check whether the text is a plain decimal number of any precision."""
    return _matches_pattern(text, _DECIMAL_PATTERN)


def to_text(value: Column, data_type: DataType) -> Column:
    """Format a value as the feed does: plain digits, and timestamps truncated to seconds."""
    text = value.cast("string")
    return (
        F.substring_index(text, ".", 1)
        if isinstance(data_type, TimestampNTZType)
        else text
    )
