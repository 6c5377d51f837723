"""Prefilter a large table for the rows that changes may affect, without shuffling the table.

An hour of changes can easily have too many keys to broadcast, yet affect only a small part of the
table. A bitmap of the key hashes (a single-hash Bloom filter) has a bounded size and rules out most
rows. Only the remaining rows need to be merged.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import quoted
from landfall.runtime import estimate_size_bytes

# Tables below this size are cheap to shuffle.
_MIN_TABLE_BYTES = 1024**3
# Scanning the table twice is only worthwhile if it is this many times larger than its changes.
_MIN_SIZE_RATIO = 5
# Maximum bitmap size in 64-bit words. The false positive rate is 6% at 4 keys per word and 39% at
# 32 keys per word.
_MAX_WORDS = 2**21
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32


class PrefilterResult(NamedTuple):
    """Rows that may match a changed key (``suspect``) and rows that cannot (``clear``)."""

    suspect: DataFrame
    clear: DataFrame


def screen(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> PrefilterResult:
    """Split the target table by whether each row may match a key in the materialized changes.

    If prefiltering is not worth the cost, all rows are returned as ``suspect``.
    """
    table_bytes = estimate_size_bytes(target)
    if table_bytes >= max(
        _MIN_TABLE_BYTES, _MIN_SIZE_RATIO * estimate_size_bytes(changes)
    ):
        key_count = changes.count()
        if key_count <= _MAX_WORDS * _MAX_KEYS_PER_WORD:
            word_count = min(_MAX_WORDS, key_count // _KEYS_PER_WORD + 1)
            return _split_by_bitmap(target, changes, keys, word_count)
    return PrefilterResult(suspect=target, clear=target.limit(0))


def _split_by_bitmap(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], word_count: int
) -> PrefilterResult:
    position = F.pmod(F.xxhash64(*map(quoted, keys)), F.lit(64 * word_count))
    bit_cols = {"_word": F.shiftright(position, 6), "_bit": (position % 64).cast("int")}
    typed_keys = (
        F.col(quoted(key)).cast(target.schema[key].dataType).alias(key) for key in keys
    )
    bitmap = (
        changes.select(*typed_keys)
        .withColumns(bit_cols)
        .groupBy("_word")
        .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    )
    joined = target.withColumns(bit_cols).join(F.broadcast(bitmap), "_word", "left")
    is_set = F.getbit("_bits", "_bit").eqNullSafe(1)
    return PrefilterResult(
        *(joined.filter(c).drop(*bit_cols, "_bits") for c in (is_set, ~is_set))
    )
