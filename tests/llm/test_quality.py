import math
import random
import re
from collections import Counter

import pytest

from landfall.llm import jobs, quality, quantile_sketch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    read_sample_rows,
    table,
)

BASE_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_quality_metrics(doc_id, text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def add_symbols(text, interval):
    return " ".join(
        word + "#" * (i % interval == 0) for i, word in enumerate(text.split())
    )


def test_sample_corpus_matches_reference_metrics_and_quality_labels(spark, data_dirs):
    rows = read_sample_rows(data_dirs["sf0.01"], "documents", "doc_id", "text")
    labels = dict(read_sample_rows(data_dirs["sf0.01"], "labels", "doc_id", "quality"))

    actual = jobs.apply_quality_rules(spark, data_dirs["sf0.01"]).collect()

    label_matches = [
        row.kept == labels[row.doc_id]
        for row in actual
        if row.doc_id in labels and not row.base_failed
    ]
    assert sort_rows(
        tuple(row)[: len(BASE_METRIC_COLUMNS)] for row in actual
    ) == sort_rows(reference_quality_metrics(*row) for row in rows)
    assert not any(row.kept and row.base_failed for row in actual)
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_metrics_match_reference_for_repetition_whitespace_and_edge_cases(spark):
    rng = random.Random(10)
    fragments = ["a ", "a ", "b\n", "b\r\n", "\t", "<é>\x0b", "\x0c", "\u00a0", "😀 "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 60)))) for n in range(200)
    ]
    rows += [
        (200, f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}"),
        (201, "same " * 50_000),
        *EDGE_CASE_ROWS,
    ]

    result_df = quality.evaluate_quality(documents(spark, rows))

    assert reference_quality_metrics(*rows[200])[-2:] == (10, False)
    assert sort_rows(result_df.select(BASE_METRIC_COLUMNS)) == sort_rows(
        reference_quality_metrics(*row) for row in rows
    )


def test_thresholds_are_per_source_with_language_fallback_for_small_groups(spark):
    rows = [(n, generate_text(n, 60), "en", "news") for n in range(500)]
    rows += [
        (n, add_symbols(generate_text(n, 60), 2 + n % 2), "en", "code")
        for n in range(500, 560)
    ]
    rows += [
        (n, add_symbols(generate_text(n, 60), 2), None, f"site{n % 6}")
        for n in range(560, 620)
    ]
    groups = [
        ("en", "code"),
        (None, None),
        ("en", "news"),
        ("en", "tiny"),
        ("rare", "tiny"),
    ]
    rows += [
        (1000 + n, add_symbols(generate_text(1000, 60), 2), *group)
        for n, group in enumerate(groups)
    ]

    rejected_df = quality.evaluate_quality(documents(spark, rows)).filter("NOT kept")

    assert sort_rows(rejected_df.select("doc_id", "failed_rules")) == [
        (n, ["symbols"]) for n in (1002, 1003, 1004)
    ]


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    rng = random.Random(11)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(2000)]
    values_df = table(
        spark,
        "key long, part long, value double",
        [(0, n % 7, value) for n, value in enumerate([None, *values])],
    )
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}

    sketches_df = quantile_sketch.sketch(values_df, ["key", "part"], "value")
    estimates = quantile_sketch.estimate_quantiles(
        sketches_df, ["key"], quantiles
    ).first()

    assert estimates["count"] == len(values)
    for name, quantile in quantiles.items():
        exact = sorted(values)[math.ceil(quantile * len(values)) - 1]
        assert estimates[name] == pytest.approx(
            exact, rel=quantile_sketch.RELATIVE_ERROR
        )
