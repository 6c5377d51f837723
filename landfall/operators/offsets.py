"""Query the offset ledger and reconcile it with the messages it tracks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.positions import CURRENT, EARLIEST, parse_partition_offsets
from landfall.functions.times import from_millis
from landfall.operators.envelopes import (
    MESSAGE_ID_COLUMNS,
    TABLE,
    has_unreadable_rows,
    parse_record_key,
    row_count,
)
from landfall.operators.sequences import Walk, latest, total
from landfall.runtime import broadcast_if_small, materialize

PARTITION = ("topic", "msg_partition")

# Offsets are packed into bitmap words of 2^6 bits, which are compared in blocks of 2^14 words.
_WORD_BITS = 6
_BLOCK_BITS = 14


def current_entries(ledger: DataFrame) -> DataFrame:
    """Return each job's ``resume_offset``: the end of its latest current entry, or ``earliest``."""
    is_current = F.col("status") == CURRENT
    latest_entry = F.max(F.when(is_current, F.struct("entry_id", "end_offset")))
    return ledger.groupBy("job_name").agg(
        latest_entry["entry_id"].alias("entry_id"),
        F.coalesce(latest_entry["end_offset"], F.lit(EARLIEST)).alias("resume_offset"),
        F.count_if(is_current).alias("current_entries"),
    )


def resume_offsets(ledger: DataFrame) -> DataFrame:
    """Return the minimum ``next_offset`` per partition across all jobs' current entries."""
    return (
        current_entries(ledger)
        .select(F.inline(parse_partition_offsets(F.col("resume_offset"))))
        .groupBy(*PARTITION)
        .agg(F.min("next_offset").alias("next_offset"))
    )


def filter_from_position(messages: DataFrame, position: str) -> DataFrame:
    """Keep the messages at or after ``position``. Partitions it omits are not filtered."""
    if position == EARLIEST:
        return messages
    return (
        _join_start_offsets(messages, position)
        .filter(_is_pending())
        .select(*messages.columns)
    )


def filter_before_position(messages: DataFrame, position: str) -> DataFrame:
    """Keep the messages before ``position``; the complement of :func:`filter_from_position`."""
    return (
        _join_start_offsets(messages, position)
        .filter(~_is_pending())
        .select(*messages.columns)
    )


def _join_start_offsets(messages: DataFrame, position: str) -> DataFrame:
    # Safe to broadcast: only one row per partition listed in the position string.
    start_offsets = messages.sparkSession.tvf.inline(
        parse_partition_offsets(F.lit(position))
    )
    return messages.join(F.broadcast(start_offsets), list(PARTITION), "left")


def _is_pending() -> Column:
    return F.coalesce(F.col("msg_offset") >= F.col("next_offset"), F.lit(True))


def explode_positions(
    entries: DataFrame, id_cols: Sequence[str], **positions: str
) -> DataFrame:
    """Explode position columns into one row per entry and partition, with an offset per position.

    ``id_cols`` identify an entry. Each keyword maps an output column to the position column it
    reads; the output is null for partitions missing from that position.
    """
    position_map = F.create_map(
        *(item for name in positions for item in (F.lit(name), positions[name]))
    )
    return (
        entries.select(*id_cols, F.explode(position_map).alias("side", "position"))
        .select(*id_cols, "side", F.inline(parse_partition_offsets(F.col("position"))))
        .groupBy(*id_cols, *PARTITION)
        .agg(
            *(
                F.min(F.when(F.col("side") == name, F.col("next_offset"))).alias(name)
                for name in positions
            )
        )
    )


def find_discontinuities(ledger: DataFrame) -> DataFrame:
    """Find per-partition offset gaps and overlaps between each job's consecutive ledger entries."""
    entries = ledger.select("job_name", "entry_id", "start_offset", "end_offset")
    prev_end = latest(F.coalesce("end_offset", F.lit(EARLIEST)))
    with_previous = Walk.through(entries, ["job_name"], ["entry_id"]).look_back(
        previous=prev_end
    )
    candidates = with_previous.filter(F.col("start_offset") != F.col("previous"))
    offsets = explode_positions(
        candidates,
        ["entry_id", "job_name"],
        previous_end="previous",
        this_start="start_offset",
    )
    offset_delta = F.try_subtract("this_start", "previous_end")
    is_gap = F.col("this_start") > F.col("previous_end")
    return offsets.filter(F.col("this_start") != F.col("previous_end")).withColumns(
        {
            "finding": F.when(is_gap, "gap").otherwise("overlap"),
            "offset_count": F.abs(offset_delta),
        }
    )


def count_records_per_entry(ledger: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Count the records and change rows in each ledger entry's offset range.

    Entries may overlap arbitrarily, so this avoids a range join with the records. Instead, an
    entry's count is the running total at its end offsets minus that at its start offsets.
    """
    ranges = explode_positions(
        ledger, ["entry_id"], start_next="start_offset", end_next="end_offset"
    ).filter(
        F.coalesce(
            F.col("start_next") < F.col("end_next"), F.col("end_next").isNotNull()
        )
    )
    offsets_by_sign = F.create_map(F.lit(-1), "start_next", F.lit(1), "end_next")
    bounds = ranges.select(
        "entry_id", *PARTITION, F.explode(offsets_by_sign).alias("sign", "msg_offset")
    )
    count_cols = ["message_count", "row_count"]
    entry_counts = (
        _count_before_bounds(bounds.dropna(subset="msg_offset"), envelopes)
        .groupBy("entry_id")
        .agg(*(F.sum(F.col("sign") * F.col(name)).alias(name) for name in count_cols))
    )
    return (
        ledger.select("entry_id", "job_name")
        .join(entry_counts, "entry_id", "left")
        .fillna(0, count_cols)
    )


def _count_before_bounds(bounds: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Add the partition's cumulative ``message_count`` and ``row_count`` before each bound.

    The scan runs over words of 64 offsets, each with one record bitmask per distinct row count. A
    bound sorts after its own word, so that word's records at or after the bound are subtracted.
    """
    words = (
        pack_offsets(envelopes.withColumn("rows", row_count()), ["rows"])
        .groupBy(*PARTITION, "word")
        .agg(F.collect_list(F.struct("word", "rows", "bits")).alias("masks"))
    )
    indexed_bounds = bounds.withColumn("word", F.shiftright("msg_offset", _WORD_BITS))
    events = words.unionByName(indexed_bounds, allowMissingColumns=True)
    weights = {"message_count": lambda mask: 1, "row_count": lambda mask: mask["rows"]}

    def count_weighted_bits(name: str, masks: Column, filter_mask: Column) -> Column:
        def accumulate(acc: Column, mask: Column) -> Column:
            return acc + F.bit_count(mask["bits"].bitwiseAND(filter_mask)) * weights[
                name
            ](mask)

        return F.aggregate(masks, F.lit(0).cast("bigint"), accumulate)

    masks = F.col("masks")
    running_totals = Walk.through(events, PARTITION, ["word", "msg_offset"]).look_back(
        last_masks=latest(masks),
        **{
            name: total(count_weighted_bits(name, masks, F.expr("-1L")))
            for name in weights
        },
    )
    same_word_masks = F.filter("last_masks", lambda mask: mask["word"] == F.col("word"))
    from_bound_mask = F.expr(f"shiftleft(-1L, int(pmod(msg_offset, {2**_WORD_BITS})))")
    return running_totals.filter(masks.isNull()).select(
        *bounds.columns,
        *(
            (
                F.col(name)
                - count_weighted_bits(name, same_word_masks, from_bound_mask)
            ).alias(name)
            for name in weights
        ),
    )


def pack_offsets(
    messages: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Pack each partition's offsets into a bitmap, with one ``bits`` value per 64-offset ``word``.

    Duplicate records set the same bit. Offsets are dense, so this deduplicates them while shuffling
    only one row in 64. ``group_cols`` and ``extra_aggs`` add grouping columns and aggregates.
    """
    word = F.shiftright("msg_offset", _WORD_BITS).alias("word")
    bit = F.expr(f"shiftleft(1L, int(pmod(msg_offset, {2**_WORD_BITS})))")
    return messages.groupBy(*PARTITION, *group_cols, word).agg(
        F.bit_or(bit).alias("bits"), *extra_aggs
    )


def mark_pending(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the ledger's ``next_offset`` and an ``is_pending`` flag to each message."""
    start_offsets = broadcast_if_small(materialize(resume_offsets(ledger)))
    return messages.join(start_offsets, list(PARTITION), "left").withColumn(
        "is_pending", _is_pending()
    )


def measure_lag(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute consumer lag per partition: the count and oldest timestamp of unread records."""
    words = pack_offsets(
        mark_pending(messages, ledger),
        ["next_offset", "is_pending"],
        F.max("msg_offset").alias("highest"),
        F.min("msg_time").alias("oldest"),
    )
    is_pending = F.col("is_pending")
    return words.groupBy(*PARTITION, "next_offset").agg(
        (F.max("highest") + 1).alias("log_end"),
        F.sum(F.when(is_pending, F.bit_count("bits")).otherwise(0)).alias(
            "pending_count"
        ),
        F.min(F.when(is_pending, F.col("oldest"))).alias("oldest_pending"),
    )


def measure_freshness(ledger: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Compute each source table's freshness from the commit times of its ingested changes.

    Partitions lag by different amounts, so a table can contain changes up to ``newest_landed`` and
    still be missing older ones. ``complete_before`` is the completeness watermark: all changes
    committed before it have been ingested. It is null if no pending change has a commit time.

    The watermark does not cover ``unplaced_messages``: pending messages with no commit time or with
    unreadable rows. A malformed message is attributed to the table in its record key, falling back
    to null names. Duplicates are counted each time, as they are during ingestion.
    """
    table_cols = (
        F.when(F.col("is_named"), F.col(name)).otherwise(from_record_key).alias(name)
        for name, from_record_key in zip(TABLE, parse_record_key())
    )
    has_rows = F.col("is_named") & (row_count() > 0)
    changes = envelopes.filter(has_rows | has_unreadable_rows()).select(
        *MESSAGE_ID_COLUMNS,
        *table_cols,
        F.when(has_rows, F.col("commit_ms")).alias("commit_ms"),
        row_count().alias("rows"),
    )
    is_pending = F.col("is_pending")
    commit_ms = F.col("commit_ms")
    return (
        mark_pending(changes, ledger)
        .groupBy(*TABLE)
        .agg(
            F.sum(F.when(~is_pending, F.col("rows")).otherwise(0)).alias("landed_rows"),
            F.sum(F.when(is_pending, F.col("rows")).otherwise(0)).alias("pending_rows"),
            from_millis(F.max(F.when(~is_pending, commit_ms))).alias("newest_landed"),
            from_millis(F.min(F.when(is_pending, commit_ms))).alias("complete_before"),
            F.count_if(is_pending & commit_ms.isNull()).alias("unplaced_messages"),
        )
    )


def find_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges between the records of each partition.

    Contiguous ranges are compared within blocks of about a million offsets. Only each block's first
    and last offset enter the partition-wide window, which finds the gaps between blocks.
    """

    def find_gaps_between(ranges: DataFrame, *group_cols: str) -> DataFrame:
        prev_highest = F.lag("highest").over(
            Window.partitionBy(*group_cols).orderBy("lowest")
        )
        return ranges.select(
            *PARTITION,
            (prev_highest + 1).alias("first_missing"),
            (F.col("lowest") - 1).alias("last_missing"),
            (F.col("lowest") - prev_highest - 1).alias("missing_count"),
        ).filter(F.col("missing_count") > 0)

    offset_ranges = _unpack_offset_ranges(pack_offsets(messages))
    blocks = offset_ranges.groupBy(*PARTITION, "block").agg(
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    )
    return find_gaps_between(offset_ranges, *PARTITION, "block").unionByName(
        find_gaps_between(blocks, *PARTITION)
    )


def _unpack_offset_ranges(words: DataFrame) -> DataFrame:
    """Unpack bitmap words into contiguous offset ranges from ``lowest`` through ``highest``."""

    def get_boundary_offsets(neighbor_bits: Column) -> Column:
        boundary_bits = F.col("bits").bitwiseAND(F.bitwise_not(neighbor_bits))
        bit_indexes = F.sequence(F.lit(0), F.lit(2**_WORD_BITS - 1))
        return F.transform(
            F.filter(
                bit_indexes, lambda bit_index: F.getbit(boundary_bits, bit_index) == 1
            ),
            lambda bit_index: F.shiftleft("word", _WORD_BITS) + bit_index,
        )

    offset_ranges = F.arrays_zip(
        get_boundary_offsets(F.shiftleft("bits", 1)).alias("lowest"),
        get_boundary_offsets(F.shiftrightunsigned("bits", 1)).alias("highest"),
    )
    block = F.shiftright("word", _BLOCK_BITS).alias("block")
    return words.select(*PARTITION, block, F.inline(offset_ranges))
