"""Mergeable quantile sketches (DDSketch), stored as rows of value counts per logarithmic bin.

Sketches are merged by summing the counts per bin, so they support partial aggregation before a
shuffle, roll up to coarser groups, and are independent of how the data is partitioned.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
SMALLEST_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Summarise non-negative values per key as rows of keys, bin and count. Nulls are skipped."""
    scaled = F.greatest(F.col(value_col) / SMALLEST_VALUE, F.lit(1.0))
    bin_index = F.ceil(F.log(scaled) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bin")
    return df.filter(F.col(value_col).isNotNull()).groupBy(*keys, bin_index).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example across deliveries or sources."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's value ``count`` and one named quantile column per probability in [0, 1].

    Estimates are within ``RELATIVE_ERROR`` of the true quantile. Values up to ``SMALLEST_VALUE``
    are reported as 0.
    """
    key_window = Window.partitionBy(*keys)
    bin_index = F.col("bin")
    cumulative_fraction = F.sum("count").over(key_window.orderBy("bin")) / F.sum(
        "count"
    ).over(key_window)
    midpoint = F.pow(F.lit(_BUCKET_GROWTH_FACTOR), bin_index) * (
        2 * SMALLEST_VALUE / (1 + _BUCKET_GROWTH_FACTOR)
    )
    bins = merge(sketches, keys).withColumns(
        {
            "reached": cumulative_fraction,
            "middle": F.when(bin_index > 0, midpoint).otherwise(0.0),
        }
    )
    return bins.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        *(
            F.min(F.when(F.col("reached") >= probability, F.col("middle"))).alias(name)
            for name, probability in probabilities.items()
        ),
    )
