"""Near-duplicate clustering using DartMinHash LSH banding and exact similarity verification.

Each text is represented as a set of five-word shingles weighted by frequency. Words are lowercased
runs of ASCII letters, digits and non-ASCII characters. A text with fewer than five words is a
single shingle. A text with no words matches only identical texts, and null is treated as empty.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm import arrays, corpus, grouping
from landfall.llm.corpus import DOCUMENT_KEY_COLUMNS, stored, stored_compactly
from landfall.llm.darts import compute_dart_signatures

# A text's index within its batch and a shingle's hash are packed into one 64-bit key.
_SHINGLE_BITS = 56
_SHINGLE_MASK = (1 << _SHINGLE_BITS) - 1
_TEXTS_PER_BATCH = 1 << (64 - _SHINGLE_BITS)
# Bits kept per signature value in a sketch, used to prefilter pairs before reading their texts.
_SKETCH_BITS = 4
_SCREEN_DEVIATIONS = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose weighted Jaccard similarity is at least ``threshold``.

    Only texts whose signatures match in an entire band are compared. With the defaults, this misses
    6 in 100,000 pairs exactly at the threshold, and almost none above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    @property
    def length(self) -> int:
        return self.bands * self.band_rows


def classify_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document a ``class_id`` and ``class_size``, and flag one per class as ``kept``.

    A class is a connected component of matching texts. Its id is the smallest doc_id (nulls last),
    and that document is kept, with ties broken by text hash. Rows with the same id and text are
    deduplicated.
    """
    return corpus.materialize_result(
        docs.sparkSession, lambda: _build_duplicate_classes(docs, config)
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unmodified row per near-duplicate class."""
    duplicate_keys = (
        classify_near_duplicates(docs, config)
        .filter("NOT kept")
        .select(*DOCUMENT_KEY_COLUMNS)
    )
    wrapped_docs = corpus.deduplicate_documents(corpus.wrap_rows(docs))
    return wrapped_docs.join(duplicate_keys, DOCUMENT_KEY_COLUMNS, "left_anti").select(
        "row.*"
    )


def weighted_jaccard(left: pa.Array, right: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the row-wise weighted Jaccard similarity of two batches of texts."""
    (left_keys, left_counts), (right_keys, right_counts) = (
        _count_shingles(texts, shingle_words) for texts in (left, right)
    )
    _, left_idx, right_idx = np.intersect1d(
        left_keys, right_keys, assume_unique=True, return_indices=True
    )
    min_counts = np.minimum(left_counts[left_idx], right_counts[right_idx])
    intersection = np.bincount(
        _extract_text_indices(left_keys[left_idx]), min_counts, minlength=len(left)
    )
    total = np.bincount(_extract_text_indices(left_keys), left_counts) + np.bincount(
        _extract_text_indices(right_keys), right_counts
    )
    return intersection / (total - intersection)


def _build_duplicate_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build the classes, first collapsing identical texts into one node to avoid comparing them."""
    texts = docs.select(*corpus.id_and_text(), *corpus.document_key())
    signatures = stored(_compute_signatures(texts, config))
    nodes = signatures.dropDuplicates(["digest"]).withColumn(
        "node", F.monotonically_increasing_id()
    )
    nodes = stored(nodes)
    clusters = _cluster_similar_texts(nodes, texts, config)

    roots = nodes.join(clusters, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    roots = stored_compactly(roots.select("digest", "root"))
    distinct_docs = signatures.select(
        "doc_id", *DOCUMENT_KEY_COLUMNS, "digest"
    ).distinct()
    members = stored_compactly(distinct_docs.join(roots, "digest").drop("digest"))
    sort_key = F.struct(*DOCUMENT_KEY_COLUMNS, "doc_id")
    classes = members.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    return members.join(stored_compactly(classes), "root").select(
        "doc_id",
        *DOCUMENT_KEY_COLUMNS,
        F.col("first.doc_id").alias("class_id"),
        F.col("size").alias("class_size"),
        (sort_key == F.col("first")).alias("kept"),
    )


def _cluster_similar_texts(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = stored_compactly(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    collision_count = F.sum("count").over(Window.partitionBy("node")).alias("meetings")
    members = node_buckets.join(shared_buckets, "bucket").select(
        "bucket", "node", collision_count
    )
    members = stored_compactly(
        members.join(nodes.select("node", "sketch", *DOCUMENT_KEY_COLUMNS), "node")
    )

    candidates = members.select("node", *DOCUMENT_KEY_COLUMNS).distinct()
    contents = texts.join(candidates, DOCUMENT_KEY_COLUMNS).dropDuplicates(
        DOCUMENT_KEY_COLUMNS
    )
    contents = stored(contents.select("node", F.col("text").alias("content")))

    def is_candidate_pair(left: Column, right: Column) -> Column:
        return _may_reach_threshold(left, right, config)

    def filter_similar_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        similarities = weighted_jaccard(
            batch["high_content"], batch["low_content"], config.shingle_words
        )
        return batch.select(grouping.PAIR_COLUMNS).filter(
            pa.array(similarities >= config.threshold)
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pair_contents = grouping.join_pair_contents(pairs, contents)
        return corpus.map_arrow_slices(
            pair_contents,
            filter_similar_pairs,
            "high long, low long",
            max_rows=_TEXTS_PER_BATCH,
        )

    # The text with the most bucket collisions is closest to the original, and so to all variants.
    pivot_candidate = F.struct("meetings", "node", "sketch")
    pivots = stored_compactly(
        members.groupBy("bucket").agg(F.max(pivot_candidate).alias("pivot"))
    )
    seed_pairs = (
        members.join(pivots, "bucket")
        .filter(
            F.expr("node != pivot.node")
            & is_candidate_pair(F.col("sketch"), F.col("pivot.sketch"))
        )
        .groupBy("node")
        .agg(F.max(F.struct("pivot.meetings", "pivot.node")).alias("pivot"))
        .select(*grouping.order_pair("node", "pivot.node"))
    )

    def rebucket(unresolved: DataFrame) -> DataFrame:
        return _bucket_by_rare_shingles(unresolved, contents, config)

    return grouping.cluster_by_links(
        members.drop(*DOCUMENT_KEY_COLUMNS),
        seed_pairs,
        is_candidate_pair,
        verify_pairs,
        rebucket,
    )


def _bucket_by_rare_shingles(
    unresolved: DataFrame, contents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Use exact prefix filtering to separate texts that share a band but are below the threshold.

    The overlap of two texts is bounded by the weight of their rarest shared shingle plus all more
    frequent shingles in each text (``offer``). A text is assigned to a shingle's bucket only if
    this bound could meet the threshold against the lowest-weight text in that bucket. This entirely
    prunes texts that differ too much from the original of a large cluster or only share a passage.
    """

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = _count_shingles(batch["content"], config.shingle_words)
        shingles = (keys & _SHINGLE_MASK).view(np.int64)
        return pa.record_batch(
            {
                "bucket": shingles,
                "node": batch["node"].take(_extract_text_indices(keys)),
                "times": counts,
            }
        )

    texts = stored_compactly(contents.join(unresolved, "node"))
    nodes = texts.drop("content")
    shingles = stored(
        corpus.map_arrow_slices(
            texts, explode_shingles, "bucket long, node long, times long"
        )
    )
    shared_shingles = stored_compactly(
        shingles.groupBy("bucket").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    max_overlap = F.col("offer")
    weight = F.col("sketch.weight")
    prefixes = stored_compactly(
        shingles.join(shared_shingles, "bucket")
        .select("bucket", "node", F.sum("times").over(frequency_window).alias("offer"))
        .join(nodes, "node")
        .filter(max_overlap / weight >= config.threshold)
    )
    # Merge shingles found in exactly the same texts, such as a shared passage, into one bucket.
    bucket_stats = prefixes.groupBy("bucket").agg(
        F.min(weight).alias("lightest"), F.bit_xor(F.xxhash64("node")).alias("holders")
    )
    return stored_compactly(
        prefixes.join(stored_compactly(bucket_stats), "bucket")
        .filter(
            max_overlap / (weight + F.col("lightest") - max_overlap) >= config.threshold
        )
        .groupBy(F.col("holders").alias("bucket"), "node", "sketch")
        .agg(F.max(max_overlap).alias("offer"))
        .select(
            "bucket",
            "node",
            F.col("sketch").withField("offer", max_overlap).alias("sketch"),
        )
    )


def _may_reach_threshold(
    left: Column, right: Column, config: SimilarityConfig
) -> Column:
    """Reject pairs whose overlap bound is too low or whose sketches are far below the threshold."""

    def count_mismatches(block: int) -> Column:
        planes = range(block * _SKETCH_BITS, (block + 1) * _SKETCH_BITS)
        diff_masks = (
            left["bits"][plane].bitwiseXOR(right["bits"][plane]) for plane in planes
        )
        return F.bit_count(reduce(Column.bitwiseOR, diff_masks))

    expected_mismatches = config.length * (1 - config.threshold)
    max_mismatches = (
        expected_mismatches
        + _SCREEN_DEVIATIONS * (expected_mismatches * config.threshold) ** 0.5
    )
    mismatches = reduce(
        operator.add, map(count_mismatches, range(-(-config.length // 64)))
    )
    max_overlap = F.least(left["offer"], right["offer"])
    max_similarity = max_overlap / (left["weight"] + right["weight"] - max_overlap)
    return (max_similarity >= config.threshold) & (mismatches <= max_mismatches)


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = _count_shingles(batch["text"], config.shingle_words)
        shingles = keys & _SHINGLE_MASK
        text_indices = _extract_text_indices(keys)
        signatures = compute_dart_signatures(
            np.bincount(text_indices), shingles, counts, config.length
        )
        buckets = signatures.reshape(batch.num_rows, config.bands, -1).sum(axis=2)
        weights = np.bincount(text_indices, counts).astype(np.int64)
        sketches = pa.StructArray.from_arrays(
            [weights, weights, _matrix_to_list_array(_pack_bit_planes(signatures))],
            ["weight", "offer", "bits"],
        )
        with_buckets = batch.drop_columns("text").append_column(
            "buckets", _matrix_to_list_array(buckets)
        )
        return with_buckets.append_column("sketch", sketches)

    schema = (
        "doc_id long, doc_order long, text_hash long, digest binary, "
        "buckets array<long>, sketch struct<weight long, offer long, bits array<long>>"
    )
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return corpus.map_arrow_slices(
        texts.withColumn("digest", digest),
        compute_batch_signatures,
        schema,
        max_rows=_TEXTS_PER_BATCH,
    )


def _pack_bit_planes(signatures: np.ndarray) -> np.ndarray:
    """Pack each block of 64 signature values into one 64-bit word per retained bit."""
    padded = np.pad(
        signatures.astype(np.uint8), ((0, 0), (0, -signatures.shape[1] % 64))
    )
    shifts = np.arange(_SKETCH_BITS, dtype=np.uint8)[:, None]
    bits = padded.reshape(len(padded), -1, 1, 64) >> shifts
    return np.packbits(bits & 1, axis=3).view(np.uint64).reshape(len(padded), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return arrays.build_list_array(matrix.reshape(-1).view(np.int64), offsets)


def _extract_text_indices(keys: np.ndarray) -> np.ndarray:
    return (keys >> _SHINGLE_BITS).astype(np.int64)


def _count_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and counts of each text's distinct shingles."""
    texts = texts.fill_null("")
    words, offsets = arrays.split_words(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    starts = arrays.lengths_to_offsets(np.maximum(lengths, shingle_words))
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[
        np.repeat(starts[:-1], lengths) + arrays.lengths_to_local_indices(lengths)
    ] = arrays.hash_words(words)
    for row in np.flatnonzero(lengths == 0):
        padded[starts[row]] = xxhash.xxh64_intdigest(texts[row].as_py().encode())

    multipliers = arrays.splitmix64(np.arange(shingle_words)) | 1
    sums = sum(
        padded[i : starts[-1] + i] * multipliers[i] for i in range(shingle_words)
    )
    counts = np.diff(starts) - shingle_words + 1
    text_indices = arrays.lengths_to_parent_indices(counts)
    hashes = arrays.splitmix64(
        sums[starts[text_indices] + arrays.lengths_to_local_indices(counts)]
    ) >> (64 - _SHINGLE_BITS)
    return np.unique(
        text_indices.astype(np.uint64) << _SHINGLE_BITS | hashes, return_counts=True
    )
