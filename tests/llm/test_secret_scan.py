"""Tests for secret scanning. All credentials in this module are synthetic."""

import hashlib
import math
import random
import re
import string

import pytest

from landfall.llm import jobs, secret_scan
from landfall.llm.automata import learn_automaton
from tests.llm.support import EDGE_CASE_ROWS, sort_rows, documents, read_sample_rows

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_spans(text):
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def generate_service_key(rng):
    return "zq_live_" + "".join(
        rng.choices(string.ascii_uppercase + string.digits, k=14)
    )


def generate_long_word(rng):
    return "".join(rng.choices(["tion", "er", "an", "ble", "ing"], k=9))


def collect_spans(df):
    return sort_rows(
        (row.doc_id, [tuple(span)[:3] for span in row.spans]) for row in df.collect()
    )


def test_sample_corpus_matches_reference_spans(spark, data_dirs):
    expected = []
    for doc_id, text in read_sample_rows(
        data_dirs["sf0.01"], "documents", "doc_id", "text"
    ):
        spans = reference_secret_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )

    assert sort_rows(jobs.scan_for_secrets(spark, data_dirs["sf0.01"])) == sort_rows(
        expected
    )


def test_report_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    cases = [
        ("😀é API_KEY' :  'abcdef", (1, 0, 0), "assign:3:22"),
        ("token=" + "0" * 24, (1, 0, 1), "assign:0:30,hex:6:30"),
        ("AKIA" + "Z" * 11 + "TOKEN=abcdef", (1, 1, 0), "access:0:20,assign:15:27"),
        ("password=abcde", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _, _) in enumerate(cases)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    result_df = jobs.scan_for_secrets(spark, str(tmp_path))

    assert sort_rows(result_df.drop("spans")) == sort_rows(
        (n, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        for n, (_, counts, serialized_spans) in enumerate(cases)
    )


def test_patterns_use_code_point_offsets_and_filter_by_length_after_matching(spark):
    rows = [
        (1, "😀é API_KEY' :  'abcdef and token=abcde"),
        (2, "token=" + "0" * 24 + " AKIA" + "Z" * 16 + " AKIA" + "Z" * 15),
        (3, "secret=token : abcdefg"),
        (4, "to\u212aen=abcdefgh pa\u017fswd=abcdefgh " + "f" * 23),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)

    result_df = secret_scan.scan_secrets(
        docs_df, secret_scan.learn_formats(secret_scan.label_tokens(docs_df))
    )

    truncated_key_span = ("learned", 52, 71)
    assert collect_spans(result_df) == sort_rows(
        [
            (1, [("assign", 16, 22)]),
            (
                2,
                [
                    ("assign", 6, 30),
                    ("hex", 6, 30),
                    ("access", 31, 51),
                    truncated_key_span,
                ],
            ),
            *((doc_id, []) for doc_id, _ in rows[2:]),
        ]
    )


def test_format_learned_from_assignments_detects_bare_keys(spark):
    rng = random.Random(2)
    train_rows = [
        (n, f"api_key={generate_service_key(rng)} {generate_long_word(rng)}")
        for n in range(300)
    ]
    bare_key_rows = [
        (n, f"use {generate_service_key(rng)} not {generate_long_word(rng)}")
        for n in range(100)
    ]

    formats = secret_scan.learn_formats(
        secret_scan.label_tokens(documents(spark, train_rows))
    )
    result_df = secret_scan.scan_secrets(documents(spark, bare_key_rows), formats)

    assert collect_spans(result_df) == sort_rows(
        (n, [("learned", 4, 26)]) for n in range(100)
    )


@pytest.mark.parametrize(
    "form", ["ZQ_#######", "ZQ.########.########==", "ZQ_" + "#" * 200]
)
def test_detects_full_span_of_short_dotted_and_long_bare_keys(spark, form):
    rng = random.Random(5)

    def generate_key():
        return re.sub("#", lambda _: rng.choice("GHJKLMNP23456789"), form)

    train_rows = [
        (n, f"api_key={generate_key()} {generate_long_word(rng)} letter")
        for n in range(300)
    ]
    templates = ["use {} not letter", "use {}. Or not", "env={}"]
    bare_key_rows = [(n, templates[n % 3].format(generate_key())) for n in range(60)]

    formats = secret_scan.learn_formats(
        secret_scan.label_tokens(documents(spark, train_rows))
    )
    result_df = secret_scan.scan_secrets(documents(spark, bare_key_rows), formats)

    assert collect_spans(result_df) == sort_rows(
        (n, [("learned", 4, 4 + len(form))]) for n in range(60)
    )


def test_detects_bare_keys_mislabeled_as_negative_examples(spark):
    rng = random.Random(3)
    rows = [
        (n, f"api_key={generate_service_key(rng)} {generate_long_word(rng)}")
        for n in range(300)
    ]
    rows += [(n, f"use {generate_service_key(rng)}") for n in range(300, 320)]
    docs_df = documents(spark, rows)

    result_df = secret_scan.scan_secrets(
        docs_df, secret_scan.learn_formats(secret_scan.label_tokens(docs_df))
    )

    learned_matches_df = result_df.filter(
        "array_contains(spans.kind, 'learned')"
    ).select("doc_id")
    assert sort_rows(learned_matches_df) == [(n,) for n in range(300, 320)]


def test_state_merging_preserves_fixed_prefix_and_generalizes_random_suffix():
    rng = random.Random(4)
    automaton = learn_automaton(generate_service_key(rng) for _ in range(500))
    unseen_key = generate_service_key(rng)

    assert len(automaton.steps) < 40
    assert all(
        math.isclose(sum(math.exp(log_prob) for log_prob, _ in transitions.values()), 1)
        for transitions in automaton.steps
    )
    assert (
        automaton.log_likelihood(unseen_key)
        > automaton.log_likelihood("ab_cdef" + unseen_key[7:]) + 20
    )
    assert automaton.log_likelihood("no such format") == -math.inf
    assert learn_automaton([]).log_likelihood("") == -math.inf


def test_empty_input_produces_no_formats_or_matches(spark):
    docs_df = documents(spark, [])

    assert secret_scan.learn_formats(secret_scan.label_tokens(docs_df)) is None
    assert secret_scan.scan_secrets(docs_df, None).isEmpty()
