import itertools
import re
from collections import Counter

import numpy as np
import pytest

from landfall.llm import jobs, near_dedup
from landfall.llm.darts import compute_dart_signatures
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    label_connected_components,
    documents,
    generate_text,
    read_sample_rows,
    replace_word,
)


def count_shingles(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return Counter(
        tuple(words[i : i + 5]) or text or "" for i in range(max(len(words) - 4, 1))
    )


def reference_near_dedup(rows):
    rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    shingle_counts = [count_shingles(text) for _, text in rows]
    weights = [counts.total() for counts in shingle_counts]

    def meets_jaccard_threshold(a, b):
        if 5 * min(weights[a], weights[b]) < 4 * max(weights[a], weights[b]):
            return False
        intersection = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle])
            for shingle in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        return 5 * intersection >= 4 * (weights[a] + weights[b] - intersection)

    pairs = itertools.combinations(range(len(rows)), 2)
    labels = label_connected_components(
        len(rows), (pair for pair in pairs if meets_jaccard_threshold(*pair))
    )
    return [
        (rows[i][0], rows[root][0], labels.count(root), i == root)
        for i, root in enumerate(labels)
    ]


@pytest.mark.parametrize("size, scale", [(1, 1.0), (3, 0.05), (50, 4.0), (20_000, 1.0)])
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    left_weights, right_weights = (
        np.random.default_rng(size).uniform(0.1, 1, (2, size)) * scale
    )
    elements = np.arange(size, dtype=np.uint64)

    pair_signatures = compute_dart_signatures(
        np.array([size, size]),
        np.tile(elements, 2),
        np.append(left_weights, right_weights),
        1024,
    )
    right_only_signatures = compute_dart_signatures(
        np.array([0, size]), elements[::-1], right_weights[::-1], 1024
    )

    jaccard = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert np.mean(pair_signatures[0] == pair_signatures[1]) == pytest.approx(
        jaccard, abs=0.06
    )
    assert (right_only_signatures[1] == pair_signatures[1]).all()


def test_sample_corpus_matches_brute_force(spark, data_dirs):
    rows = read_sample_rows(data_dirs["sf0.01"], "documents", "doc_id", "text")

    assert sort_rows(
        jobs.find_near_duplicates(spark, data_dirs["sf0.01"])
    ) == sort_rows(reference_near_dedup(rows))


def test_transitive_chains_large_clusters_and_shared_passages_match_brute_force(spark):
    words = generate_text(1, 400).split()
    texts = [" ".join(words[i : i + 150]) for i in range(0, 200, 12)]
    texts += [
        replace_word(generate_text(2, 120), n % 120, f"v{n}") for n in range(300)
    ] + [generate_text(3, 40)] * 50
    texts += [
        f"{generate_text(4, 80)} {generate_text(100 + n, 4 + n % 20)}"
        for n in range(60)
    ]
    texts += [
        generate_text(5, 44),
        generate_text(5, 54),
        generate_text(6, 44),
        generate_text(6, 55),
        "Two words",
        "two, WORDS!",
    ]
    texts += [" ".join([generate_text(7, 10)] * n_repeats) for n_repeats in (2, 9, 10)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    result_df = near_dedup.classify_near_duplicates(documents(spark, rows))

    assert sort_rows(
        result_df.select("doc_id", "class_id", "class_size", "kept")
    ) == sort_rows(reference_near_dedup(rows))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(8, 100)
    rows = [
        (3, text),
        (2, replace_word(text, 0, "other")),
        (2, replace_word(text, 0, "other")),
        (None, text),
        (4, None),
    ]

    deduped_df = near_dedup.drop_near_duplicates(documents(spark, rows))

    assert sort_rows(deduped_df) == sort_rows(documents(spark, [rows[1], rows[4]]))
