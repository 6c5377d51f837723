"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

A line is *normalized* by lowercasing its words (runs of letters, marks and digits) and joining them
with single spaces. Two normalized lines are a candidate pair if their SimHash fingerprints are
within a small Hamming distance or they share a :mod:`line_candidates` bucket. Candidates match if
they are within a small edit distance. The first occurrence in each connected component is kept.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm import corpus, grouping, line_candidates
from landfall.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    evaluate_once,
    stored,
    stored_compactly,
)
from landfall.llm.line_candidates import (
    BATCH_SIZE,
    SHORT_CHARS,
    allowed_edits,
    word_weight,
)
from landfall.runtime import broadcast_if_small, is_broadcastable

_SIMHASH_BITS = 64
_MAX_EDIT_DISTANCE_CELLS = 2000**2
_EIGHT_LANE_MASK = 0x0101_0101_0101_0101
_TWO_LANE_MASK = 0x0000_0001_0000_0001
_LINE_KEY_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "line_no"]
_LIGHT_COMPRESSION = {"parquet.compression.codec.zstd.level": "1"}
# Matches a run of characters other than letters, digits and marks. Java's regex engine finds the
# start much faster when the pattern does not begin with the negated character class.
_WORD_SEPARATOR_PATTERN = r"\P{LD}(?<!\p{M})[^\p{LD}\p{M}]*"
_LOOKAHEAD_WORDS = 6
# At or above this word count, alignment is cheap compared with the prefix/suffix check.
_MANY_WORDS = 200
# Pairs with less word overlap than this run the prefix/suffix check first.
_PROMISING_SHARE = 0.7
_SHORT_GAP_WORDS = 3
_MAX_PIECE_CELLS = 100**2
# Prefix/suffix characters per allowed edit. Unrelated text needs about 0.75 edits per character.
_END_WIDTH = 1.7
_MAX_SCREENED_CHARS = 2000


def dedupe_lines(
    docs: DataFrame, max_distance: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Return doc_id, the deduplicated text, n_lines, n_removed and removed_lines (zero-based).

    Lines match if their edit distance is at most ``1 - min_similarity`` times the longer length.
    Matches are always found between tiny lines, and between lines whose 64-bit fingerprints differ
    in at most ``max_distance`` bits. Other matches rely on MinHash, which finds nearly all pairs
    with changed, added or dropped words, but can miss lines with small edits in a third or more of
    their words. The first occurrence is kept, ordered by doc_id (nulls last) and then by line
    number.

    Lines without words, such as blank lines, are always kept. A null text stays null and has no
    lines. Rows with the same id and text are collapsed into one.
    """
    return _apply_line_removals(docs, max_distance, min_similarity).select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        "text",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def drop_duplicate_lines(
    docs: DataFrame, max_distance: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Like :func:`dedupe_lines`, but keep all columns and drop documents that are left blank.

    Documents with no removed lines pass through unchanged, even if their text is null or blank.
    """
    deduped = _apply_line_removals(docs, max_distance, min_similarity)
    should_keep = (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    updated_row = F.col("row").withField("text", F.col("text"))
    return deduped.filter(should_keep).select(updated_row.alias("row")).select("row.*")


def fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return the SimHash ``fingerprint`` and normalized-text hash of each line that has words.

    Each distinct word is weighted by its length in bytes, capped at ``MAX_WORD_WEIGHT``, so that
    short common words don't make all lines look similar. Tied bits are taken from the line's hash.
    """
    lines = _extract_normalized_lines(docs)
    occurrences = lines.drop("content").distinct()
    fingerprinted = occurrences.join(
        _compute_simhashes(_deduplicate_normalized_lines(lines)), "line_hash"
    )
    return fingerprinted.select(*_LINE_KEY_COLUMNS, "line_hash", "fingerprint")


def _extract_normalized_lines(docs: DataFrame) -> DataFrame:
    """Return normalized ``content`` and ``line_hash`` for each occurrence of a line with words."""
    texts = docs.select(*corpus.document_key(), F.col("text").cast("string"))
    lines = texts.select(
        *DOCUMENT_KEY_COLUMNS,
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    lines_with_words = lines.filter(F.col("line").rlike(r"[\p{LD}\p{M}]"))
    return lines_with_words.select(
        *_LINE_KEY_COLUMNS, _split_padded_words(F.col("line")).alias("words")
    ).select(
        *_LINE_KEY_COLUMNS,
        F.xxhash64("words").alias("line_hash"),
        F.trim(F.concat_ws(" ", "words")).alias("content"),
    )


def _deduplicate_normalized_lines(lines: DataFrame) -> DataFrame:
    """Return distinct normalized lines, partitioned by line_hash to avoid shuffling their words."""
    return lines.groupBy("line_hash").agg(F.first("content").alias("content"))


def _compute_simhashes(distinct_lines: DataFrame) -> DataFrame:
    """Compute each line's weighted SimHash using bit-packed vote counters.

    For each batch of words, one long holds the doubled votes for eight bits in 8-bit lanes. A
    line's batches are then summed in 32-bit lanes. Adding the bias column ``lack`` carries into bit
    30 of a lane if and only if its doubled votes exceed the total weight.
    """
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(BATCH_SIZE))
    words = [F.get("words", F.col("start") + i) for i in range(BATCH_SIZE)]
    hashed_words = (
        distinct_lines.withColumn("words", F.array_distinct(F.split("content", " ")))
        .withColumn("start", F.explode(starts))
        .withColumns({f"bits_{i}": F.xxhash64(word) for i, word in enumerate(words)})
        .withColumns({f"weight_{i}": word_weight(word) for i, word in enumerate(words)})
    )

    def pack_batch_votes(bit: int) -> str:
        votes = (
            f"(bits_{i} >> {bit} & {_EIGHT_LANE_MASK}) * weight_{i}"
            for i in range(BATCH_SIZE)
        )
        return f"2 * ({' + '.join(votes)}) AS narrow_{bit}"

    def sum_votes(bit: int) -> Column:
        return F.expr(
            f"sum(narrow_{bit % 8} >> {bit & 24} & {0xFF * _TWO_LANE_MASK}) AS ayes_{bit}"
        )

    def majority_vote(bit: int) -> str:
        tie_break = f"(line_hash >> {bit} & {_TWO_LANE_MASK})"
        return f"((ayes_{bit} + {tie_break} + lack) >> 30 & {_TWO_LANE_MASK}) << {bit}"

    total_weight = " + ".join(f"weight_{i}" for i in range(BATCH_SIZE))
    bias = F.expr(f"({2**30 - 1} - sum(total)) * {_TWO_LANE_MASK} AS lack")
    fingerprint = " | ".join(map(majority_vote, range(32)))
    # Disable ANSI mode: the top lane may reach the sign bit, and overflow checks would make the
    # generated code too large to compile.
    with corpus.settings(
        distinct_lines.sparkSession, {"spark.sql.ansi.enabled": "false"}
    ):
        batches = hashed_words.selectExpr(
            "line_hash", f"{total_weight} AS total", *map(pack_batch_votes, range(8))
        )
        vote_totals = batches.groupBy("line_hash").agg(bias, *map(sum_votes, range(32)))
        return vote_totals.selectExpr("line_hash", f"{fingerprint} AS fingerprint")


def build_pigeonhole_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` agree under at least one.

    The differing bits fall in at most ``max_distance`` blocks, so each mask omits that many blocks.
    Larger inputs use more, smaller blocks, which keeps the masks wide enough that unrelated
    fingerprints rarely collide. The block count does not affect which pairs are found.
    """
    min_mask_bits = math.log2(max(n_fingerprints, 1)) + 1
    n_blocks = max_distance + 1
    while (
        n_blocks < _SIMHASH_BITS
        and _SIMHASH_BITS * (n_blocks - max_distance) / n_blocks < min_mask_bits
    ):
        n_blocks += 1
    boundaries = [_SIMHASH_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [
        (1 << end) - (1 << start) for start, end in itertools.pairwise(boundaries)
    ]
    return [
        sum(subset)
        for subset in itertools.combinations(block_masks, n_blocks - max_distance)
    ]


def _split_padded_words(line: Column) -> Column:
    """Split a line into lowercase words, with one empty string at each end.

    Padding puts the empty tokens at known positions, so callers don't have to search for them.
    """
    return F.split(
        F.concat(F.lit(" "), F.lower(line), F.lit(" ")), _WORD_SEPARATOR_PATTERN
    )


def _normalize_line(line: Column) -> Column:
    return F.trim(F.concat_ws(" ", _split_padded_words(line)))


def _is_within_hamming_distance(
    left: Column, right: Column, max_distance: int
) -> Column:
    return F.bit_count(left.bitwiseXOR(right)) <= max_distance


def _apply_line_removals(
    docs: DataFrame, max_distance: int, min_similarity: float
) -> DataFrame:
    removals = corpus.materialize_result(
        docs.sparkSession,
        lambda: _find_lines_to_remove(docs, max_distance, min_similarity),
    )
    joined_df = corpus.deduplicate_documents(corpus.wrap_rows(docs)).join(
        removals, DOCUMENT_KEY_COLUMNS, "left"
    )
    text = F.col("row.text").cast("string")
    removed = F.col("removed_lines")

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return joined_df.select(
        "row",
        F.when(removed.isNull(), text)
        .otherwise(evaluate_once(F.split(text, "\n"), rebuild_text))
        .alias("text"),
        F.coalesce(n_newlines + 1, F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(removed, F.array()).alias("removed_lines"),
    )


def _find_lines_to_remove(
    docs: DataFrame, max_distance: int, min_similarity: float
) -> DataFrame:
    """Return the line numbers to remove from each document.

    Most lines have no duplicates and are ruled out by bucketing, so only the rest are clustered.
    """
    with corpus.settings(docs.sparkSession, _LIGHT_COMPRESSION):
        lines = stored(_extract_normalized_lines(docs))
    clusters = _cluster_similar_lines(lines, max_distance, min_similarity)
    occurrences = lines.select(F.col("line_hash").alias("node"), *_LINE_KEY_COLUMNS)
    exact_duplicates = (
        occurrences.groupBy("node").count().filter("count > 1").select("node")
    )
    roots = (
        exact_duplicates.union(clusters.select("root"))
        .withColumn("root", F.col("node"))
        .unionByName(clusters)
        .groupBy("node")
        .agg(F.min("root").alias("root"))
    )
    clustered_df = stored_compactly(
        occurrences.join(stored_compactly(roots), "node").drop("node")
    )
    line_key = F.struct(*_LINE_KEY_COLUMNS)
    first_occurrences = stored_compactly(
        clustered_df.groupBy("root").agg(F.min(line_key).alias("first"))
    )
    duplicates = clustered_df.join(first_occurrences, "root").filter(
        line_key != F.col("first")
    )
    removed_lines = F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    return duplicates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(removed_lines)


def _bucket_lines(
    lines: DataFrame, max_distance: int, min_similarity: float
) -> DataFrame:
    """Return bucket, ``node`` (the line_hash) and ``sketch`` for lines with a candidate match."""
    distinct_lines = _deduplicate_normalized_lines(lines)
    signatures = line_candidates.compute_line_signatures(distinct_lines, min_similarity)
    # Materialize all hash types as one table so they reuse the same shuffle of the lines.
    hashes = stored(
        _compute_simhashes(distinct_lines).unionByName(
            signatures, allowMissingColumns=True
        )
    )
    simhash_buckets = _bucket_fingerprints(
        hashes.select("line_hash", "fingerprint").dropna(), max_distance
    )
    candidate_buckets = line_candidates.assign_candidate_buckets(
        lines, hashes.filter("signature IS NOT NULL"), min_similarity
    )
    sketch = F.struct("fingerprint", "digest").alias("sketch")
    bucketed_df = simhash_buckets.unionByName(
        candidate_buckets, allowMissingColumns=True
    )
    return bucketed_df.select("bucket", F.col("line_hash").alias("node"), sketch)


def _bucket_fingerprints(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Return the buckets each distinct line shares with an identical or nearby fingerprint."""
    fingerprint = F.col("fingerprint")
    masks = build_pigeonhole_masks(max_distance, fingerprinted.count())
    bucket_keys = (
        F.xxhash64(mask, fingerprint.bitwiseAND(mask)) for mask in map(_as_long, masks)
    )
    counts_df = fingerprinted.groupBy("fingerprint").count()
    bucketed_df = counts_df.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    # Use aliases rather than renamed columns so both sides of the self-join reuse one shuffle.
    left = F.col("own.fingerprint")
    right = F.col("other.fingerprint")
    is_collision = F.expr("own.bucket = other.bucket") & (left != right)
    near_matches = bucketed_df.alias("own").join(
        bucketed_df.alias("other"),
        is_collision & _is_within_hamming_distance(left, right, max_distance),
        "left_semi",
    )
    exact_matches = counts_df.filter("count > 1").select(
        "fingerprint", fingerprint.alias("bucket")
    )
    return fingerprinted.join(
        stored_compactly(near_matches.unionByName(exact_matches)), "fingerprint"
    )


def _cluster_similar_lines(
    lines: DataFrame, max_distance: int, min_similarity: float
) -> DataFrame:
    """Return the connected components of matching lines, using line_hash as the node id.

    See :func:`grouping.find_connected_components` for the output format.
    """
    members = stored_compactly(_bucket_lines(lines, max_distance, min_similarity))
    candidate_hashes = stored_compactly(
        members.select(F.col("node").alias("line_hash")).distinct()
    )
    # Deduplicate to avoid skew: a shuffle join sends all copies of a very common line to one task.
    source_lines = (
        lines
        if is_broadcastable(candidate_hashes)
        else _deduplicate_normalized_lines(lines)
    )
    candidate_lines = source_lines.join(
        broadcast_if_small(candidate_hashes), "line_hash", "left_semi"
    )
    contents = stored_compactly(
        _deduplicate_normalized_lines(candidate_lines).withColumnRenamed(
            "line_hash", "node"
        )
    )

    def is_candidate(left: Column, right: Column) -> Column:
        """Compare sketches. A bucket's members all have fingerprints, all digests, or neither."""
        return F.coalesce(
            _is_within_hamming_distance(
                left["fingerprint"], right["fingerprint"], max_distance
            ),
            line_candidates.is_candidate_pair(
                left["digest"], right["digest"], min_similarity
            ),
            F.lit(True),
        )

    leaders = members.groupBy("bucket").agg(
        F.min(F.struct("node", "sketch")).alias("leader")
    )
    seed_pairs = (
        members.join(stored_compactly(leaders), "bucket")
        .filter(
            F.expr("node != leader.node")
            & is_candidate(F.col("sketch"), F.col("leader.sketch"))
        )
        .select(*grouping.order_pair("node", "leader.node"))
        .distinct()
    )
    metric = _build_edit_metric(min_similarity)
    return grouping.cluster_by_metric(
        members, contents, seed_pairs, is_candidate, metric
    )


def _build_edit_metric(min_similarity: float) -> grouping.Metric:
    def edit_distance(left: Column, right: Column) -> Column:
        n_cells = F.length(left).cast("long") * F.length(right)
        return F.when(n_cells <= _MAX_EDIT_DISTANCE_CELLS, F.levenshtein(left, right))

    def is_match(left: Column, right: Column) -> Column:
        max_length = F.greatest(F.length(left), F.length(right))
        distance = F.call_function(
            "levenshtein", left, right, allowed_edits(max_length, min_similarity)
        )
        words = F.array(F.split(left, " "), F.split(right, " "))
        return F.when(max_length <= SHORT_CHARS, distance >= 0).otherwise(
            evaluate_once(
                words, lambda pair: is_edit_similar(pair[0], pair[1], min_similarity)
            )
        )

    def edit_budget(content: Column) -> Column:
        return allowed_edits(F.length(content), min_similarity)

    def prefilter(left: Column, right: Column) -> Column:
        """Check prefixes and suffixes, which needs no alignment.

        Lines that share only a passage usually differ at the start or end.
        """
        max_length = F.greatest(F.length(left), F.length(right))
        screen_result = screen_by_prefix_suffix(
            left, right, allowed_edits(max_length, min_similarity)
        )
        return F.when(
            max_length.between(SHORT_CHARS + 1, _MAX_SCREENED_CHARS), screen_result
        )

    return grouping.Metric(edit_distance, edit_budget, is_match, prefilter)


def _as_long(mask: int) -> Column:
    return F.lit(int.from_bytes(mask.to_bytes(8), signed=True)).cast("long")


def is_edit_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether two word arrays are similar by character-level edit distance.

    The exact distance costs O(m * n), so cheaper upper bounds are tried first: replacing each
    differing word entirely, deleting and inserting all words outside a common subsequence, and
    computing the distance only for the gaps between aligned words. Trimming the same number of
    characters from both texts never increases the distance, so a short prefix or suffix of the
    differing region rejects most dissimilar lines. The full distance is computed only for the
    remaining pairs. Neither these shortcuts nor their order affect the result.
    """

    def replacement_cost(left_word: Column, right_word: Column) -> Column:
        return F.when(left_word == right_word, 0).otherwise(
            F.greatest(F.length(left_word), F.length(right_word)) + 1
        )

    def common_prefix_length(left_words: Column, right_words: Column) -> Column:
        matches = F.zip_with(left_words, right_words, lambda a, b: a.eqNullSafe(b))
        return F.array_position(F.array_append(matches, False), False).cast("int") - 1

    def strip_common_affixes(affix_lengths: Column) -> Column:
        prefix_length = affix_lengths[0]
        n_trimmed = F.least(
            prefix_length + affix_lengths[1], F.size(left), F.size(right)
        )
        return F.array(
            *(
                _join_words(
                    F.slice(words, prefix_length + 1, F.size(words) - n_trimmed)
                )
                for words in (left, right)
            )
        )

    def is_similar(lengths: Column) -> Column:
        max_edits = allowed_edits(F.array_max(lengths) - 1, min_similarity)
        affix_lengths = F.array(
            common_prefix_length(left, right),
            common_prefix_length(F.reverse(left), F.reverse(right)),
        )
        replacement_bound = F.aggregate(
            F.zip_with(left, right, replacement_cost), F.lit(0), lambda acc, x: acc + x
        )
        indel_bound = lengths[0] + lengths[1] - 2 * _greedy_common_length(left, right)
        anchor_bound = bound_edit_distance(left, right)
        within_budget = (
            (replacement_bound <= max_edits)
            | (indel_bound <= max_edits)
            | (anchor_bound <= max_edits)
        )
        texts = evaluate_once(affix_lengths, strip_common_affixes)
        screen_result = evaluate_once(
            texts, lambda pair: screen_by_prefix_suffix(pair[0], pair[1], max_edits)
        )
        exact_result = evaluate_once(
            texts,
            lambda pair: F.call_function("levenshtein", pair[0], pair[1], max_edits)
            >= 0,
        )

        def apply_checks(bounds_first: Column) -> Column:
            early_screen = F.when(~bounds_first, screen_result)
            late_screen = F.when(bounds_first, screen_result)
            return F.coalesce(
                early_screen, F.when(within_budget, True), late_screen, exact_result
            )

        overlap = F.try_divide(
            F.size(F.array_intersect(left, right)), F.size(F.array_distinct(left))
        )
        return evaluate_once(
            (F.size(left) >= _MANY_WORDS) | (overlap >= _PROMISING_SHARE), apply_checks
        )

    return evaluate_once(
        F.array(F.length(_join_words(left)), F.length(_join_words(right))), is_similar
    )


def bound_edit_distance(left: Column, right: Column) -> Column:
    """Return an upper bound on the edit distance of two word arrays, tight if they are similar.

    The arrays are aligned on anchor words that appear in both in the same order, and only the gaps
    between anchors are compared. One nearby matching word closes a short gap. Other gaps require
    three consecutive matches, or five if the match is far from its expected position.
    """

    def gap_cost(texts: Column) -> Column:
        left_length = F.length(texts[0])
        right_length = F.length(texts[1])
        is_small = left_length.cast("long") * right_length <= _MAX_PIECE_CELLS
        return (
            F.when(texts[0] == texts[1], 0)
            .when(is_small, F.levenshtein(texts[0], texts[1]))
            .otherwise(F.greatest(left_length, right_length))
        )

    def add_gap_cost(state: Column, n_left: Column, n_right: Column) -> Column:
        left_gap = _join_words(F.slice(left, state["own"] + 1, n_left))
        right_gap = _join_words(F.slice(right, state["others"] + 1, n_right))
        return state["edits"] + evaluate_once(F.array(left_gap, right_gap), gap_cost)

    def build_state(left_pos: Column, right_pos: Column, edits: Column) -> Column:
        return F.struct(
            left_pos.alias("own"), right_pos.alias("others"), edits.alias("edits")
        )

    def hash_trigram(words: Column, pos: Column) -> Column:
        return F.xxhash64(
            F.get(words, pos), F.get(words, pos + 1), F.get(words, pos + 2)
        )

    def align_word(state: Column, pos: Column, trigrams: Column) -> Column:
        word = F.get(left, pos)
        n_left = pos - state["own"]
        right_start = state["others"]
        expected_pos = right_start + n_left

        def match_at_offset(offset: int) -> Column:
            match_pos = expected_pos + offset
            return F.when(
                (n_left >= -offset) & (F.get(right, match_pos) == word), match_pos
            )

        def validate_anchor(match_pos: Column) -> Column:
            is_near = F.abs(match_pos - expected_pos) <= _LOOKAHEAD_WORDS
            match_extends = hash_trigram(left, pos + 2) == F.get(
                trigrams, match_pos + 2
            )
            return F.when(
                (match_pos >= right_start) & (is_near | match_extends), match_pos
            )

        def close_gap(match_pos: Column) -> Column:
            next_state = build_state(
                pos + 1,
                match_pos + 1,
                add_gap_cost(state, n_left, match_pos - right_start),
            )
            return F.when(match_pos.isNull(), state).otherwise(next_state)

        anchor = F.coalesce(
            F.when(
                n_left <= _SHORT_GAP_WORDS,
                F.coalesce(*map(match_at_offset, (0, -1, 1))),
            ),
            evaluate_once(
                F.array_position(trigrams, hash_trigram(left, pos)).cast("int") - 1,
                validate_anchor,
            ),
        )
        is_aligned = (n_left == 0) & (word == F.get(right, right_start))
        aligned_state = build_state(pos + 1, right_start + 1, state["edits"])
        return F.when(is_aligned, aligned_state).otherwise(
            evaluate_once(anchor, close_gap)
        )

    return evaluate_once(
        F.transform(right, lambda _, pos: hash_trigram(right, pos)),
        lambda trigrams: F.aggregate(
            F.transform(left, lambda _, pos: pos),
            build_state(F.lit(0), F.lit(0), F.lit(0)),
            lambda state, pos: align_word(state, pos, trigrams),
            lambda state: add_gap_cost(state, F.size(left), F.size(right)),
        ),
    )


def screen_by_prefix_suffix(left: Column, right: Column, max_edits: Column) -> Column:
    """Check by prefix and suffix if two texts are within ``max_edits``; null if inconclusive."""

    def compare_affixes(n_trimmed: Column) -> Column:
        prefix_dist, suffix_dist = (
            F.levenshtein(
                *(slice_fn(text, F.length(text) - n_trimmed) for text in (left, right))
            )
            for slice_fn in (F.left, F.right)
        )
        return F.when(n_trimmed <= 0, prefix_dist <= max_edits).when(
            (prefix_dist > max_edits) | (suffix_dist > max_edits), False
        )

    affix_length = (max_edits * _END_WIDTH).cast("int")
    return evaluate_once(
        F.greatest(F.length(left), F.length(right)) - affix_length, compare_affixes
    )


def _join_words(words: Column) -> Column:
    return F.concat_ws(" ", words, F.lit(""))


def _greedy_common_length(left: Column, right: Column) -> Column:
    """Return the character length of a greedy common word subsequence, plus one space per word."""

    def align_word(state: Column, word: Column) -> Column:
        def match_at_offset(offset: int) -> Column:
            pos = state["place"] + offset
            length = state["length"] + F.length(word) + 1
            next_state = F.struct((pos + 1).alias("place"), length.alias("length"))
            return F.when(F.get(right, pos) == word, next_state)

        return F.coalesce(*map(match_at_offset, range(_LOOKAHEAD_WORDS)), state)

    initial_state = F.struct(F.lit(0).alias("place"), F.lit(0).alias("length"))
    return F.aggregate(left, initial_state, align_word)["length"]
