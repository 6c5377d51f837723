"""Detect benchmark contamination in a corpus using a positional inverted index.

The index is partitioned by document into size-limited segments, so frequent terms cause no extra
skew and building it needs no shuffle. A search fetches the postings of the benchmark's terms and
intersects them within each segment, rarest term first.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A *window*
is a word n-gram from a benchmark item.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm import arrays, corpus

SEGMENT_BYTES = 8 << 20
BLOCK_BYTES = 2 << 20

_INDEX_SCHEMA = (
    "segment long, term string, gaps array<int>, "
    "documents array<struct<doc_id long, doc_order long, text_hash long, n_words long>>"
)
_MATCH_SCHEMA = (
    "segment long, doc_no long, doc_id long, item_id string, "
    "first_word long, end_word long, exact boolean"
)
_ROW_KEY_COLUMNS = ["segment", "doc_no"]
_CANDIDATE_BATCH_SIZE = 500_000
_NO_TERM = -1


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build, materialize and return a positional inverted index of ``docs``.

    Word positions are consecutive within a segment. Each segment has one row per ``term``, with
    delta-encoded positions in ``gaps``, and one row with a null term that lists its ``documents``.
    If ``path`` is given, the index can be reloaded from there to search for other benchmarks.
    """
    segment_counter = iter(range(1 << 32))

    def index_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _build_segment_index(
            TaskContext.get().partitionId() << 32 | next(segment_counter), batch
        )

    keyed_docs = docs.select(*corpus.id_and_text(), *corpus.document_key())
    index = corpus.map_arrow_slices(
        keyed_docs, index_segment, _INDEX_SCHEMA, segment_bytes, max_rows=100_000
    )
    return corpus.stored(index, path)


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the document word ranges that match windows of ``items`` (item_id, text).

    An item shorter than ``window`` words forms a single window; an item with no words forms none.
    A match is either ``exact`` or has the window's words in order with up to ``slop`` extra words.
    Overlapping matches of one item may be merged. ``first_word`` is zero-based and ``end_word`` is
    exclusive. Item ids are cast to strings, with nulls replaced by the empty string.

    Items are broadcast in blocks of about ``block_bytes``, with one index scan per block.
    """
    blocks = _iter_item_blocks(items, block_bytes)
    block_matches = [
        _search_index(index, _Windows.of(block, window), slop) for block in blocks
    ]
    return reduce(DataFrame.unionByName, block_matches)


def measure_contamination(
    index: DataFrame, items: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Return contamination metrics for every indexed row, including duplicates and null ids.

    ``n_hit`` counts the words covered by exact matches, and ``item_ids`` lists their sorted,
    distinct item ids. Only exact matches set ``contaminated``. ``n_near`` counts the words covered
    by exact or near matches. Null text has no words.
    """
    is_exact = F.col("exact")
    match_coverage = find_matches(index, items, window, slop).select(
        *_ROW_KEY_COLUMNS,
        F.when(is_exact, F.col("item_id")).alias("item_id"),
        _count_newly_covered_words(is_exact).alias("n_hit"),
        _count_newly_covered_words(F.lit(True)).alias("n_near"),
    )
    totals = match_coverage.groupBy(*_ROW_KEY_COLUMNS).agg(
        F.sum("n_hit").alias("n_hit"),
        F.sum("n_near").alias("n_near"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    documents = index.select(
        "segment", F.posexplode("documents").alias("doc_no", "document")
    )
    return documents.join(totals, _ROW_KEY_COLUMNS, "left").select(
        "document.*",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Drop rows whose text contains a window of any item, leaving other rows unchanged."""

    def find_contaminated_keys() -> DataFrame:
        report = measure_contamination(build_index(docs), items, window, slop=0)
        return report.filter("contaminated").select(*corpus.DOCUMENT_KEY_COLUMNS)

    contaminated_keys = corpus.materialize_result(
        docs.sparkSession, find_contaminated_keys
    )
    return (
        corpus.wrap_rows(docs)
        .join(contaminated_keys, corpus.DOCUMENT_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def _count_newly_covered_words(condition: Column) -> Column:
    """Count the words each match adds to its document's coverage, filtered by ``condition``."""
    doc_window = Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy("first_word", "end_word")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    covered_end = F.max(F.when(condition, F.col("end_word"))).over(preceding_rows)
    n_new_words = F.col("end_word") - F.greatest("first_word", covered_end)
    return F.when(condition, F.greatest(n_new_words, F.lit(0)))


def _build_segment_index(segment_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words, doc_offsets = arrays.split_words(batch["text"])
    encoded = words.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    n_terms = len(encoded.dictionary)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
    term_offsets = arrays.lengths_to_offsets(np.bincount(term_ids, minlength=n_terms))
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]

    documents = batch.drop_columns("text").append_column(
        "n_words", pa.array(np.diff(doc_offsets))
    )
    doc_list_offsets = np.append(np.zeros(n_terms + 1, int), batch.num_rows)
    terms = encoded.dictionary.cast(pa.string())
    return pa.record_batch(
        {
            "segment": np.full(n_terms + 1, segment_id),
            "term": pa.concat_arrays([terms, pa.nulls(1, pa.string())]),
            "gaps": arrays.build_list_array(
                gaps, np.append(term_offsets, term_offsets[-1])
            ),
            "documents": arrays.build_list_array(
                documents.to_struct_array(), doc_list_offsets
            ),
        }
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = items.select(item_id, F.col("text").cast("string")).dropna().distinct()
    total_bytes = items.select(
        F.sum(F.octet_length("item_id") + F.octet_length("text"))
    ).first()[0]
    n_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    for block_id in range(n_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
        ).toArrow()


@dataclass(frozen=True)
class _Windows:
    """The distinct windows of a block's items, encoded as rows of vocabulary indices."""

    item_ids: pa.Array
    vocabulary: pa.Array
    items: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_size: int) -> "_Windows":
        words, offsets = arrays.split_words(block["text"].combine_chunks())
        encoded = words.dictionary_encode()
        lengths = np.diff(offsets)
        n_windows = np.where(lengths > 0, np.maximum(lengths - window_size + 1, 1), 0)
        item_indices = arrays.lengths_to_parent_indices(n_windows)
        positions = (
            offsets[item_indices] + arrays.lengths_to_local_indices(n_windows)
        )[:, None] + np.arange(window_size)
        term_ids = np.append(encoded.indices.to_numpy(), _NO_TERM)
        terms = term_ids[
            np.where(positions < offsets[item_indices + 1, None], positions, -1)
        ]
        distinct = np.unique(
            np.column_stack((item_indices, terms)).astype(np.int32), axis=0
        )
        vocabulary = encoded.dictionary.cast(pa.string())
        return cls(
            block["item_id"].combine_chunks(),
            vocabulary,
            distinct[:, 0],
            distinct[:, 1:],
        )


def _search_index(index: DataFrame, windows: _Windows, slop: int) -> DataFrame:
    spark = index.sparkSession
    corpus.ship_library(spark)
    broadcast_windows = spark.sparkContext.broadcast(windows)
    terms = pa.concat_arrays([windows.vocabulary, pa.nulls(1, pa.string())])
    query_terms = F.broadcast(spark.createDataFrame(pa.table({"wanted": terms})))
    postings = index.join(
        query_terms, F.col("term").eqNullSafe(F.col("wanted")), "left_semi"
    )
    return postings.groupBy("segment").applyInArrow(
        lambda rows: _search_segment(rows, broadcast_windows.value, slop), _MATCH_SCHEMA
    )


class _Postings:
    """A segment's postings for a vocabulary, stored as a sorted array of (term, position) keys."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array):
        terms = pc.index_in(rows["term"], vocabulary).to_numpy().astype(np.int64)
        gaps, offsets = arrays.flatten_list_array(rows["gaps"])
        lengths = np.diff(offsets)
        prefix_sums = arrays.lengths_to_offsets(gaps)
        keys = prefix_sums[1:] + np.repeat(
            (terms << 32) - prefix_sums[offsets[:-1]], lengths
        )
        self._keys = np.concatenate(([-(1 << 62)], np.sort(keys), [1 << 62]))
        self._starts = np.searchsorted(self._keys, np.arange(len(vocabulary) + 1) << 32)
        self.lengths = np.diff(self._starts)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of ``terms``."""
        lengths = self.lengths[terms]
        indices = np.repeat(
            self._starts[terms], lengths
        ) + arrays.lengths_to_local_indices(lengths)
        return self._keys[indices] & 0xFFFFFFFF

    def first_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or a large positive value."""
        base = terms.astype(np.int64) << 32
        return self._keys[np.searchsorted(self._keys, base + positions)] - base

    def last_before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before a position, or a large negative value."""
        base = terms.astype(np.int64) << 32
        return self._keys[np.searchsorted(self._keys, base + positions) - 1] - base


def _search_segment(rows: pa.Table, windows: _Windows, slop: int) -> pa.Table:
    documents = pc.list_flatten(rows["documents"]).combine_chunks()
    doc_offsets = arrays.lengths_to_offsets(documents.field("n_words").to_numpy())
    postings = _Postings(rows.filter(rows["term"].is_valid()), windows.vocabulary)

    term_mask = windows.terms != _NO_TERM
    frequencies = np.where(
        term_mask, postings.lengths[windows.terms], np.iinfo(np.int64).max
    )
    candidate_counts = frequencies.min(axis=1)
    candidate_windows = np.flatnonzero(candidate_counts)
    match_ranges = [np.zeros((3, 0), np.int64)]
    for batch_start, batch_end in arrays.split_by_budget(
        candidate_counts[candidate_windows], _CANDIDATE_BATCH_SIZE
    ):
        batch_windows = candidate_windows[batch_start:batch_end]
        frequency_order = np.argsort(frequencies[batch_windows], axis=1, kind="stable")
        row_indices, anchors = _intersect_postings(
            postings, windows.terms[batch_windows], frequency_order, slop
        )
        window_indices = batch_windows[row_indices]
        starts, ends = _find_shortest_spans(
            postings,
            windows.terms[window_indices],
            frequency_order[row_indices, 0],
            anchors,
            slop,
        )
        n_extra_words = ends - starts - term_mask[window_indices].sum(axis=1)
        doc_indices = np.searchsorted(doc_offsets, anchors, "right") - 1
        is_valid = (
            (n_extra_words <= slop)
            & (starts >= doc_offsets[doc_indices])
            & (ends <= doc_offsets[doc_indices + 1])
        )
        labels = windows.items[window_indices].astype(np.int64) * 2 + (
            n_extra_words == 0
        )
        match_ranges.append(
            _merge_overlapping_ranges(
                labels[is_valid], starts[is_valid], ends[is_valid]
            )
        )

    labels, starts, ends = np.concatenate(match_ranges, axis=1)
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    return pa.table(
        {
            "segment": np.full(len(doc_indices), rows["segment"][0].as_py()),
            "doc_no": doc_indices,
            "doc_id": documents.field("doc_id").take(doc_indices),
            "item_id": windows.item_ids.take(labels // 2),
            "first_word": starts - doc_offsets[doc_indices],
            "end_word": ends - doc_offsets[doc_indices],
            "exact": labels % 2 == 1,
        }
    )


def _intersect_postings(
    postings: _Postings, terms: np.ndarray, frequency_order: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find positions of each window's rarest term where all other terms align within ``slop``."""
    rarest_terms = terms[np.arange(len(terms)), frequency_order[:, 0]]
    row_indices = arrays.lengths_to_parent_indices(postings.lengths[rarest_terms])
    anchors = postings.positions(rarest_terms)
    for rank in range(1, terms.shape[1]):
        columns = frequency_order[row_indices, rank]
        term_ids = terms[row_indices, columns]
        offsets = columns - frequency_order[row_indices, 0]
        min_positions = anchors + offsets - slop * (offsets < 0)
        in_range = (term_ids == _NO_TERM) | (
            postings.first_from(term_ids, min_positions) <= min_positions + slop
        )
        row_indices = row_indices[in_range]
        anchors = anchors[in_range]
    return row_indices, anchors


def _find_shortest_spans(
    postings: _Postings,
    terms: np.ndarray,
    anchor_columns: np.ndarray,
    anchors: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's shortest span with the terms in order, or an oversized span if none."""
    window_size = terms.shape[1]
    first, last = anchors.copy(), anchors.copy()
    for column in range(window_size):
        mask = (column > anchor_columns) & (terms[:, column] != _NO_TERM)
        positions = postings.first_from(terms[mask, column], last[mask] + 1)
        last[mask] = np.minimum(positions, anchors[mask] + window_size + slop)
    for column in reversed(range(window_size)):
        mask = column < anchor_columns
        positions = postings.last_before(terms[mask, column], first[mask])
        first[mask] = np.maximum(positions, anchors[mask] - window_size - slop)
    return first, last + 1


def _merge_overlapping_ranges(
    labels: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge overlapping ranges per label and return the stacked labels, starts and ends."""
    start_keys = np.sort(labels << 32 | starts)
    end_keys = np.sort(labels << 32 | ends)
    is_new_range = np.ones(len(start_keys), bool)
    is_new_range[1:] = start_keys[1:] >= end_keys[:-1]
    start_keys = start_keys[is_new_range]
    end_keys = end_keys[np.roll(is_new_range, -1)]
    return np.stack((start_keys >> 32, start_keys & 0xFFFFFFFF, end_keys & 0xFFFFFFFF))
