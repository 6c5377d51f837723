import itertools
import random
from collections import Counter
from unittest import mock

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from landfall.llm import grouping, line_dedup
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    label_connected_components,
    documents,
    generate_text,
    table,
    replace_word,
)
from tests.support import shuffled_rows


def normal_form(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", line.lower()))


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def are_similar(left, right):
    """Return whether the edit distance is at most 20% of the longer line's length.

    Each edit changes at most two character bigrams, so a bigram prefilter rejects most pairs.
    """
    longer, shorter = sorted((left, right), key=len, reverse=True)
    unmatched_bigrams = Counter(itertools.pairwise(longer)) - Counter(
        itertools.pairwise(shorter)
    )
    max_edits = len(longer) // 5
    return (
        unmatched_bigrams.total() <= 2 * max_edits
        and edit_distance(left, right) <= max_edits
    )


def reference_duplicate_line_indices(lines):
    pairs = itertools.combinations(range(len(lines)), 2)
    edges = [(a, b) for a, b in pairs if are_similar(lines[a], lines[b])]
    return {
        i
        for i, root in enumerate(label_connected_components(len(lines), edges))
        if root != i
    }


def get_removed_line_indices(spark, lines):
    deduped_df = line_dedup.dedupe_lines(documents(spark, [(1, "\n".join(lines))]))
    return set(deduped_df.first().removed_lines)


def test_fingerprints_match_weighted_simhash(spark):
    lines = [
        generate_text(seed, n_words)
        for seed, n_words in enumerate([1, 2, 7, 40, 30_000])
    ]

    actual = line_dedup.fingerprint_lines(
        documents(spark, [(1, "\n".join(lines).upper())])
    ).collect()

    assert len(actual) == len(lines)
    for row in actual:
        words = {word.encode() for word in lines[row.line_no].split()}
        weighted_hashes = [
            (xxhash.xxh64_intdigest(word, 42), min(len(word), 8)) for word in words
        ]
        for bit in range(64):
            bit_sum = sum(
                weight if word_hash >> bit & 1 else -weight
                for word_hash, weight in weighted_hashes
            )
            assert bit_sum == 0 or (bit_sum > 0) == bool(row.fingerprint >> bit & 1)


@pytest.mark.parametrize("n_fingerprints", [0, 10**4, 10**7, 10**12])
def test_pigeonhole_masks_cover_hamming_distance_three(n_fingerprints):
    masks = line_dedup.build_pigeonhole_masks(3, n_fingerprints)

    assert min(mask.bit_count() for mask in masks) >= n_fingerprints.bit_length() - 1
    for flipped_bits in itertools.combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


def test_dedupe_lines_matches_brute_force(spark):
    rng = random.Random(5)
    lines = []
    for seed in range(4):
        words = generate_text(seed, 24).split()
        lines += [
            replace_word(" ".join(words), rng.randrange(24), f"w{n}") for n in range(12)
        ]
        lines += [" ".join([*words, letter]) for letter in "abcdefgh"]
        lines += [", ".join(words).upper(), " ".join(words), " ".join(reversed(words))]
    rng.shuffle(lines)
    docs_df = documents(
        spark, [(i // 4, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4)]
    )
    fingerprints = {
        4 * row.doc_order + row.line_no: row.fingerprint
        for row in line_dedup.fingerprint_lines(docs_df).collect()
    }
    normalized_lines = list(map(normal_form, lines))
    simhash_pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(lines)), 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3
    ]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(lines)), 2)
        if are_similar(normalized_lines[a], normalized_lines[b])
    ]
    expected = [
        i
        for i, root in enumerate(label_connected_components(len(lines), edges))
        if root != i
    ]

    actual = line_dedup.dedupe_lines(docs_df).collect()

    assert (
        set(simhash_pairs) - set(edges)
        and set(edges) - set(simhash_pairs)
        and len(expected) > 4
    )
    assert (
        sorted(
            4 * row.doc_id + line_no for row in actual for line_no in row.removed_lines
        )
        == expected
    )


def test_detects_near_threshold_duplicates_across_line_lengths(spark):
    rng = random.Random(8)
    lines = []
    for seed in range(120):
        line = edited = generate_text(seed, [3, 5, 9, 12, 14, 30][seed % 6])
        while are_similar(line, edited):
            variant, words = edited, edited.split()
            pos = rng.randrange(len(words))
            n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
            words[pos : pos + n_deleted] = generate_text(
                rng.getrandbits(32), n_inserted
            ).split()
            edited = " ".join(words)
        lines += [line, variant if variant != line else f"{line[:5]}0{line[6:]}"]
    expected = reference_duplicate_line_indices(lines)

    actual = get_removed_line_indices(spark, lines)

    assert len(expected) == 120
    assert actual <= expected and len(actual) >= 0.97 * len(expected)


def test_short_and_unspaced_lines_match_by_character_similarity(spark):
    rng = random.Random(9)
    lines = ["".join(rng.choices("abé", k=rng.randint(3, 14))) for _ in range(200)]
    unspaced = "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(300))
    lines += [unspaced, f"{unspaced[:100]}かな{unspaced[110:]}"]
    lines += [
        "opqrstuvwxyz01",
        "opqrstuvwxyz012",
        generate_text(1, 30)[:78],
        generate_text(1, 30)[:84],
    ]

    assert get_removed_line_indices(spark, lines) == reference_duplicate_line_indices(
        list(map(normal_form, lines))
    )


def test_is_edit_similar_matches_exact_edit_distance(spark):
    rng = random.Random(6)

    def generate_words():
        return rng.choices(["a", "ab", "é😀", "abab"], k=rng.randint(1, 7))

    pairs = [(generate_words(), generate_words()) for _ in range(500)]
    pairs.append(
        (
            generate_text(1, 60).split(),
            [*generate_text(2, 5).split(), *generate_text(1, 55).split()],
        )
    )
    pairs_df = table(spark, "one array<string>, other array<string>", pairs)

    result_df = pairs_df.select(
        "one", "other", line_dedup.is_edit_similar(F.col("one"), F.col("other"), 0.75)
    )

    for left, right, is_similar in result_df.collect():
        left, right = " ".join(left), " ".join(right)
        assert is_similar == (
            4 * edit_distance(left, right) <= max(len(left), len(right))
        )


def test_prefix_suffix_screen_rejects_partial_overlaps_and_agrees_with_edit_distance(
    spark,
):
    rng = random.Random(11)

    def generate_string():
        return "".join(rng.choices("aé😀", k=rng.randint(0, 12)))

    pairs = [
        (generate_string(), generate_string(), rng.randint(0, 6)) for _ in range(1000)
    ]
    left, right = (
        " ".join(
            [generate_text(seed, 5), generate_text(3, 50), generate_text(seed + 3, 45)]
        )
        for seed in (1, 2)
    )
    dissimilar_pairs = [
        (left, right, len(left) // 5),
        (left[::-1], right[::-1], len(left) // 5),
    ]
    pairs_df = table(
        spark, "one string, other string, allowed int", pairs + dissimilar_pairs
    )
    input_cols = [F.col(name) for name in ("one", "other", "allowed")]

    actual = dict(
        pairs_df.select(
            F.struct(*input_cols), line_dedup.screen_by_prefix_suffix(*input_cols)
        ).collect()
    )

    assert [actual[pair] for pair in dissimilar_pairs] == [False, False]
    for (left, right, max_edits), screen_result in actual.items():
        assert screen_result in (None, edit_distance(left, right) <= max_edits)


def test_screen_rejects_high_overlap_pairs_only_when_dissimilar(spark):
    pairs = [
        tuple(
            f"{generate_text(seed, n_prefix_words)} {generate_text(3, 50)} {seed}"
            for seed in (1, 2)
        )
        for n_prefix_words in range(1, 25)
    ]
    pairs_df = table(spark, "one string, other string", pairs)
    screen_col = line_dedup._build_edit_metric(0.8).screen(F.col("one"), F.col("other"))

    actual = dict(pairs_df.select(F.struct("one", "other"), screen_col).collect())

    assert {actual[pair] for pair in pairs if are_similar(*pair)} == {None}
    assert {actual[pair] for pair in pairs[19:]} == {False}


def test_very_long_lines_with_shifted_words_are_similar(spark):
    words = generate_text(3, 100_000).split()
    shifted = ["added", *words[:40_000], *words[40_003:], "ending"]
    pairs_df = table(
        spark, "one array<string>, other array<string>", [(words, shifted)]
    )

    assert sort_rows(
        pairs_df.select(line_dedup.is_edit_similar(F.col("one"), F.col("other"), 0.8))
    ) == [(True,)]


def test_bound_edit_distance_returns_upper_bound(spark):
    rng = random.Random(12)
    vocabulary = ["a", "ab", "é😀", "abab", "b", "x" * 40]
    pairs = []
    for _ in range(150):
        left = rng.choices(vocabulary, k=rng.randint(1, 20))
        right = list(left)
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(right))
            n_deleted = rng.randint(0, 9)
            right[pos : pos + n_deleted] = rng.choices(vocabulary, k=rng.randint(1, 9))
        pairs.append((left, right))
    pairs_df = table(spark, "one array<string>, other array<string>", pairs)
    bound_col = line_dedup.bound_edit_distance(F.col("one"), F.col("other"))

    for left, right, upper_bound in pairs_df.select(
        "one", "other", bound_col
    ).collect():
        assert upper_bound >= edit_distance(" ".join(left), " ".join(right))
        assert (upper_bound == 0) == (left == right)


def test_bound_edit_distance_realigns_after_inserted_and_deleted_passages(spark):
    words = generate_text(5, 5000).split()
    inserted = generate_text(6, 50).split()
    misspelt = [f"{word}0" if i % 10 == 5 else word for i, word in enumerate(words)]
    edited = [*inserted, *misspelt[:2000], *misspelt[2100:]]
    expected_edits = len(" ".join([*inserted, *words[2000:2100], ""])) + 490
    pairs_df = table(spark, "one array<string>, other array<string>", [(words, edited)])

    result_df = pairs_df.select(
        line_dedup.bound_edit_distance(F.col("one"), F.col("other"))
    )

    assert sort_rows(result_df) == [(expected_edits,)]


def test_near_duplicates_are_not_shuffled_once_per_shared_band(spark, as_on_a_cluster):
    lines = [
        f"{generate_text(seed, 40)} {suffix}" for seed in range(300) for suffix in "ab"
    ]

    with shuffled_rows(spark) as shuffle_row_counts:
        actual = get_removed_line_indices(spark, lines)

    assert actual == set(range(1, 600, 2))
    assert sum(shuffle_row_counts) < 200 * len(lines)


def test_keeps_first_occurrence_and_leaves_edge_case_rows_unchanged(spark):
    rows = [
        (2, "Accept all cookies!\n\nown line\n---\naccept ALL cookies\n"),
        (1, "first\naccept all cookies\n\n---"),
        (None, "Own line.\nlast"),
        *EDGE_CASE_ROWS,
    ]
    expected_unchanged = {
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text in EDGE_CASE_ROWS
    }
    expected_deduped = [
        (2, "\nown line\n---\n", 6, 2),
        (1, rows[1][1], 4, 0),
        (None, "last", 2, 1),
    ]

    result_df = line_dedup.dedupe_lines(documents(spark, rows)).drop("removed_lines")

    assert sort_rows(result_df) == sort_rows([*expected_deduped, *expected_unchanged])


def test_finds_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(7)
    edges = [(n + 1, n) for n in range(40)] + [(99, n) for n in range(50, 70)]
    edges += {
        tuple(sorted(rng.sample(range(100, 200), 2), reverse=True)) for _ in range(70)
    }

    components_df = grouping.find_connected_components(
        table(spark, "high long, low long", edges)
    )

    assert sort_rows(components_df) == sort_rows(
        (node, root)
        for node, root in enumerate(label_connected_components(200, edges))
        if node != root
    )


def test_finds_all_matches_in_large_bucket_without_seed_edges(spark):
    members_df = table(
        spark,
        "bucket long, node long, sketch long",
        [(0, n, n % 300) for n in range(600)],
    )
    empty_seeds_df = table(spark, "high long, low long", []).select(
        grouping.PAIR_COLUMNS
    )

    clusters_df = grouping.cluster_by_links(
        members_df,
        empty_seeds_df,
        lambda left, right: left == right,
        lambda pairs_df: pairs_df,
    )

    assert sort_rows(clusters_df) == sort_rows((n + 300, n) for n in range(300))


def test_separates_large_clusters_in_shared_buckets_without_enumerating_pairs(spark):
    words = generate_text(4, 18).split()
    lines = [
        " ".join([*ordered_words, str(n)])
        for ordered_words in (words, words[::-1])
        for n in range(400)
    ]

    with shuffled_rows(spark) as shuffle_row_counts:
        actual = get_removed_line_indices(spark, lines)

    assert actual == set(range(800)) - {0, 400}
    assert max(shuffle_row_counts) < 100 * len(lines)


def test_cluster_by_metric_matches_brute_force_within_buckets(spark):
    rng = random.Random(10)
    values = [rng.randrange(rng.choice([40, 40, 2000])) for _ in range(700)]
    blocking_keys = [
        {
            (bucket, (node + node // 7 * (bucket % 2)) % 2)
            for bucket in rng.sample(range(6), 3)
        }
        for node in range(700)
    ]
    candidates = [
        (b, a)
        for a, b in itertools.combinations(range(700), 2)
        if blocking_keys[a] & blocking_keys[b]
    ]
    edges = [(b, a) for b, a in candidates if abs(values[a] - values[b]) <= 12]
    metric = grouping.Metric(
        distance=lambda left, right: F.when(left % 100 != 99, F.abs(left - right)),
        reach=lambda _: F.lit(12),
        match=lambda left, right: F.abs(left - right) <= 12,
    )
    members = [
        (bucket, node, sketch)
        for node in range(700)
        for bucket, sketch in blocking_keys[node]
    ]

    clusters_df = grouping.cluster_by_metric(
        table(spark, "bucket long, node long, sketch long", members),
        table(spark, "node long, content long", list(enumerate(values))),
        table(spark, "high long, low long", candidates[::20]).select(
            grouping.PAIR_COLUMNS
        ),
        lambda left, right: left == right,
        metric,
    )

    assert sort_rows(clusters_df) == sort_rows(
        (node, root)
        for node, root in enumerate(label_connected_components(700, edges))
        if node != root
    )


def test_large_cluster_members_are_materialized_once_across_seeding_rounds(spark):
    values = [0] * 2000 + [100] * 300 + [1000 + 10 * n for n in range(100)]
    members = [(bucket, node, 0) for node in range(len(values)) for bucket in range(4)]
    metric = grouping.Metric(
        distance=lambda left, right: F.abs(left - right),
        reach=lambda _: F.lit(1),
        match=lambda left, right: F.abs(left - right) <= 1,
    )
    materialize = grouping.stored_compactly
    member_row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        member_row_counts.append(
            materialized_df.count() if "member" in materialized_df.columns else 0
        )
        return materialized_df

    with mock.patch.object(grouping, "stored_compactly", materialize_and_count):
        clusters_df = grouping.cluster_by_metric(
            table(spark, "bucket long, node long, sketch long", members),
            table(spark, "node long, content long", list(enumerate(values))),
            spark.range(1, 2000).selectExpr("id AS high", "0L AS low"),
            lambda left, right: left == right,
            metric,
        )

    assert sort_rows(clusters_df) == sort_rows(
        [(n, 0) for n in range(1, 2000)] + [(n, 2000) for n in range(2001, 2300)]
    )
    assert sum(member_row_counts) == len(members)
