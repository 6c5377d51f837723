"""Candidate generation (blocking) for near-duplicate lines, using only built-in Spark functions.

Tiny lines are bucketed by every deletion variant within their edit budget, so no similar pair of
tiny lines is missed. Other lines use MinHash LSH with 32 bands of four hashes. The features are
words for long lines, and character 4-grams for lines that are short or have few spaces. Two lines
that share 80% of their features collide about 99% of the time; recall drops with less overlap.

The length tiers overlap: each extends down to the shortest line that could be similar to a line
too long for the previous tier.
"""

import random
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm import corpus
from landfall.llm.corpus import stored_compactly

MAX_WORD_WEIGHT = 8
TINY_CHARS = 14
SHORT_CHARS = 80
# Features per row. They are batched because updating an aggregate costs far more than hashing.
BATCH_SIZE = 8

_GRAM_CHARS = 4
_UNSPACED_WORD_BYTES = 16
# A signature has 16 parts, each packing four MinHashes into 16-bit lanes.
_PARTS = 16
_LANES = 4
_BANDS = 32
_BANDS_PER_BATCH = 8
# Lines that share 80% of their features differ in 20 of 64 MinHashes on average.
_MAX_DIFFERING = 40


def compute_line_signatures(
    distinct_lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return signature, line_hash, chars and the MinHashes for each line and feature type.

    ``distinct_lines`` has one row of line_hash and ``content`` per distinct line. No shuffle is
    needed if it is already partitioned by line_hash.
    """
    n_chars = F.length("content")
    n_bytes = F.octet_length("content")
    n_words = n_bytes - F.octet_length(F.replace("content", F.lit(" "))) + 1
    use_ngrams = (n_chars <= SHORT_CHARS) | (n_bytes > _UNSPACED_WORD_BYTES * n_words)

    def select_tier(prev_tier_max: int, lines: DataFrame) -> DataFrame:
        min_chars = (
            prev_tier_max + 1 - allowed_edits(F.lit(prev_tier_max + 1), min_similarity)
        )
        columns = {
            "signature": F.xxhash64("line_hash", F.lit(prev_tier_max)),
            "chars": n_chars,
        }
        return lines.filter(n_chars >= min_chars).withColumns(columns)

    padding = F.lit(" " * (_GRAM_CHARS - 1))
    utf16_bytes = F.encode(F.concat(padding, "content", padding), "UTF-16BE")
    ngram_df = select_tier(TINY_CHARS, distinct_lines.filter(use_ngrams)).withColumn(
        "units", utf16_bytes
    )
    ngram_df, positions = _batch_positions(
        ngram_df, F.shiftright(F.length("units"), 1) - _GRAM_CHARS
    )
    ngrams = [
        (F.substring("units", 2 * pos + 1, 2 * _GRAM_CHARS), F.lit(1))
        for pos in positions
    ]

    word_df = select_tier(SHORT_CHARS, distinct_lines).withColumn(
        "words", F.split("content", " ")
    )
    word_df, positions = _batch_positions(word_df, F.size("words") - 1)
    words = [
        (word, word_weight(word)) for word in (F.get("words", pos) for pos in positions)
    ]
    return _compute_minhashes(ngram_df, ngrams).unionByName(
        _compute_minhashes(word_df, words)
    )


def assign_candidate_buckets(
    lines: DataFrame, signatures: DataFrame, min_similarity: float
) -> DataFrame:
    """Return bucket, line_hash and ``digest`` for lines that share a bucket with a possible match.

    ``lines`` has line_hash and ``content``; ``signatures`` is the materialized output of
    :func:`compute_line_signatures` for those lines. Tiny-line buckets need no digest, so theirs is
    null.
    """
    # Process the bands in sequential batches to limit the shuffle data on disk at any one time.
    band_batches = (
        range(start, start + _BANDS_PER_BATCH)
        for start in range(0, _BANDS, _BANDS_PER_BATCH)
    )
    bucket_dfs = (
        stored_compactly(
            _filter_colliding_rows(_compute_lsh_bands(signatures, bands), "signature")
        )
        for bands in band_batches
    )
    digests = signatures.select(
        "signature", "line_hash", _build_digest().alias("digest")
    )
    lsh_buckets = _deduplicate_buckets(
        reduce(lambda a, b: a.union(b), bucket_dfs)
    ).join(digests, "signature")
    is_candidate = is_candidate_pair(
        F.col("own.digest"), F.col("other.digest"), min_similarity
    )
    lsh_buckets = _filter_colliding_rows(
        lsh_buckets.drop("signature"), "line_hash", is_candidate
    )
    tiny_buckets = _filter_colliding_rows(
        _generate_deletion_variants(lines, min_similarity), "line_hash"
    ).distinct()
    return lsh_buckets.unionByName(tiny_buckets, allowMissingColumns=True)


def is_candidate_pair(left: Column, right: Column, min_similarity: float) -> Column:
    """Check that two digests have compatible line lengths and enough matching MinHashes.

    This filters out pairs that collided in a band only by chance.
    """

    def count_mismatches(field: str) -> Column:
        bits = left[field].bitwiseXOR(right[field])
        for shift in (1, 2):
            bits = bits.bitwiseOR(F.shiftright(bits, shift))
        return F.bit_count(bits.bitwiseAND(0x1111_1111_1111_1111))

    max_edits = allowed_edits(F.greatest(left["chars"], right["chars"]), min_similarity)
    n_mismatches = sum(count_mismatches(f"nibbles_{i}") for i in range(_PARTS // 4))
    return (F.abs(left["chars"] - right["chars"]) <= max_edits) & (
        n_mismatches <= _MAX_DIFFERING
    )


def allowed_edits(n_chars: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between similar lines, given the longer line's length."""
    return F.floor(n_chars * (1 - min_similarity) + 1e-9).cast("int")


def word_weight(word: Column) -> Column:
    """Return the word's length in bytes, capped at ``MAX_WORD_WEIGHT``, or 0 for null."""
    return F.least(F.coalesce(F.octet_length(word), F.lit(0)), F.lit(MAX_WORD_WEIGHT))


def _deduplicate_buckets(bucketed_df: DataFrame) -> DataFrame:
    """Keep one bucket per distinct member set, since near-duplicates collide in most bands."""
    members_hash = F.bit_xor(F.xxhash64("signature")).alias("members")
    unique_buckets = (
        bucketed_df.groupBy("bucket")
        .agg(members_hash)
        .groupBy("members")
        .agg(F.min("bucket"))
    )
    return bucketed_df.join(
        stored_compactly(unique_buckets.drop("members").toDF("bucket")),
        "bucket",
        "left_semi",
    )


def _filter_colliding_rows(
    bucketed_df: DataFrame, id_column: str, *conditions: Column
) -> DataFrame:
    is_collision = F.expr(
        f"own.bucket = other.bucket AND own.{id_column} != other.{id_column}"
    )
    return bucketed_df.alias("own").join(
        bucketed_df.alias("other"), [is_collision, *conditions], "left_semi"
    )


def _generate_deletion_variants(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Bucket tiny lines by the hashes of their deletion variants.

    Two similar lines can each be reduced to a common subsequence within their own edit budget.
    """
    n_chars = F.length("content")
    max_edits = F.col("edits")
    variants = (
        lines.filter(n_chars <= TINY_CHARS).select("line_hash", "content").distinct()
    )
    variants = variants.withColumns(
        {"edits": allowed_edits(n_chars, min_similarity), "place": F.lit(1)}
    )
    for n_deleted in range(int(TINY_CHARS * (1 - min_similarity) + 1e-9)):
        # Deleting at the position past the end of the line is a no-op.
        start_pos = F.when(max_edits > n_deleted, F.col("place")).otherwise(n_chars + 1)
        variants = variants.withColumn(
            "place", F.explode(F.sequence(start_pos, n_chars + 1))
        )
        variants = variants.withColumn(
            "content", F.overlay("content", F.lit(""), "place", 1)
        )
    return variants.select(F.xxhash64("content").alias("bucket"), "line_hash")


def _batch_positions(
    lines: DataFrame, last_pos: Column
) -> tuple[DataFrame, list[Column]]:
    """Explode each line into one row per batch of positions from 0 to ``last_pos``.

    Return the rows and their position columns. The final batch is padded with ``last_pos``.
    """
    starts = F.sequence(F.lit(0), F.col("last"), F.lit(BATCH_SIZE))
    batches = lines.withColumn("last", last_pos).withColumn("start", F.explode(starts))
    return batches, [F.least(F.col("start") + i, "last") for i in range(BATCH_SIZE)]


def _compute_minhashes(
    batches: DataFrame, features: list[tuple[Column, Column]]
) -> DataFrame:
    """Compute weighted MinHash signatures.

    A feature's hash ranks are divided by its weight, so its chance of being the minimum scales with
    that weight.
    """
    rng = random.Random(0)

    def min_rank(hash_idx: int) -> Column:
        multiplier = rng.getrandbits(63) | 1
        rank_exprs = (
            f"shiftrightunsigned(bits_{i} * {multiplier}, 24) * scale_{i}"
            for i in range(BATCH_SIZE)
        )
        return F.expr(f"min(least({', '.join(rank_exprs)})) AS rank_{hash_idx}")

    def pack_part(part_idx: int) -> Column:
        lanes = (
            f"((xxhash64(rank_{part_idx + _PARTS * lane}) & 65535) << {16 * lane})"
            for lane in range(_LANES)
        )
        return F.expr(" | ".join(lanes)).alias(f"part_{part_idx}")

    group_keys = ["signature", "line_hash", "chars"]
    hash_columns = {}
    for feature_idx, (feature, weight) in enumerate(features):
        hash_columns[f"bits_{feature_idx}"] = F.xxhash64(feature)
        hash_columns[f"scale_{feature_idx}"] = F.coalesce(
            (2**16 / weight).cast("long"), F.lit(0)
        )
    # Disable ANSI mode because the multiplications intentionally overflow.
    with corpus.settings(batches.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        min_ranks = (
            batches.withColumns(hash_columns)
            .groupBy(*group_keys)
            .agg(*map(min_rank, range(_PARTS * _LANES)))
        )
    return min_ranks.select(*group_keys, *map(pack_part, range(_PARTS)))


def _compute_lsh_bands(signatures: DataFrame, band_indices: range) -> DataFrame:
    """Return one LSH bucket per signature and band.

    A band takes its consecutive lanes from signature parts that are ``stride`` apart.
    """

    def hash_band(band_idx: int) -> Column:
        stride, first_part = divmod(band_idx, _PARTS)
        lanes = (
            f"(part_{(first_part + stride * lane) % _PARTS} & (65535L << {16 * lane}))"
            for lane in range(_LANES)
        )
        return F.xxhash64(F.lit(band_idx), F.expr(" | ".join(lanes)))

    buckets = F.explode(F.array(*map(hash_band, band_indices)))
    return signatures.select("signature", buckets.alias("bucket"))


def _build_digest() -> Column:
    """Build a compact struct of the line's length and four bits of each MinHash."""

    def pack_nibbles(group_idx: int) -> Column:
        masked_parts = (
            f"(part_{4 * group_idx + i} & ({0xF_000F_000F_000F} << {4 * i}))"
            for i in range(4)
        )
        return F.expr(" | ".join(masked_parts)).alias(f"nibbles_{group_idx}")

    return F.struct("chars", *map(pack_nibbles, range(_PARTS // 4)))
