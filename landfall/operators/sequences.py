"""Running aggregates over ordered groups, where a skewed key may be too large for one task.

A plain window sends all rows of a key to one task. Here the rows are first range-partitioned by key
and sort order into evenly sized slices, so a hot key spans many slices. Windows run within each
slice. A slice that continues a key starts with a seed row that aggregates the key's earlier slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import prepend_key_hash
from landfall.runtime import checkpoint

_SLICE = "_slice"
_IS_ROW = "_is_row"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` that can be resumed from its own partial results."""

    value: Column
    over_window: Callable[[Column], Column]
    over_group: Callable[[Column, Column], Column]


def latest(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null value."""
    return RunningAggregate(
        value,
        lambda col: F.last(col, ignorenulls=True),
        lambda col, order: F.max_by(col, F.when(col.isNotNull(), order)),
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(value, F.max, lambda col, _: F.max(col))


def total(value: Column) -> RunningAggregate:
    """Build a running sum."""
    return RunningAggregate(value, F.sum, lambda col, _: F.sum(col))


@dataclass(frozen=True)
class Walk:
    """Range-partitioned rows for computing running aggregates per key, ordered with nulls first."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def through(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Walk":
        """Range-partition rows into slices. A checkpoint keeps the sampled boundaries stable."""
        sliced = df.repartitionByRange(*keys, *order)
        return cls(
            checkpoint(sliced.withColumn(_SLICE, F.spark_partition_id())), keys, order
        )

    def again(self, df: DataFrame) -> "Walk":
        """Prepare another pass over rows derived from :meth:`look_back`, reusing their slices."""
        return replace(self, rows=checkpoint(df))

    def look_back(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add each aggregate over all preceding rows of the same key; null if there are none."""
        df = self.rows.withColumns(
            {name: agg.value for name, agg in aggregates.items()}
        )
        preceding_rows = (
            Window.partitionBy(*prepend_key_hash(*self.keys, _SLICE))
            .orderBy(_IS_ROW, *self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn(_IS_ROW, F.lit(True))
            .unionByName(self._openers(df, aggregates), allowMissingColumns=True)
            .withColumns(_apply_window(preceding_rows, aggregates))
            .filter(_IS_ROW)
            .drop(_IS_ROW)
        )

    def _openers(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        # Only the last key of a slice can continue into another, so at most one key per task
        # is broadcast.
        key = F.struct(*self.keys)
        last_keys = (
            self.rows.groupBy(_SLICE).agg(F.max(key).alias("_key")).select("_key")
        )
        order = F.struct(*self.order)
        slice_aggregates = [
            agg.over_group(F.col(name), order).alias(name)
            for name, agg in aggregates.items()
        ]
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn("_key", key)
            .join(F.broadcast(last_keys), "_key", "left_semi")
            .groupBy(*self.keys, _SLICE)
            .agg(*slice_aggregates)
            .withColumns(
                {**_apply_window(preceding_slices, aggregates), _IS_ROW: F.lit(False)}
            )
        )


def _apply_window(window, aggregates: dict[str, RunningAggregate]) -> dict[str, Column]:
    return {
        name: agg.over_window(F.col(name)).over(window)
        for name, agg in aggregates.items()
    }
