import hashlib
import random
import re
import string

import pytest

from landfall.llm import decontamination, jobs
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    read_sample_rows,
    table,
)

ITEM_SCHEMA = "item_id long, text string"
REPORT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def tokenize_words(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination_report(docs, items, window_size=10):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            item_key = "" if item_id is None else str(item_id)
            ngram_index.setdefault(words[start : start + window_size], set()).add(
                item_key
            )
    lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        )


def test_sample_corpus_matches_sliding_window_reference(spark, data_dirs):
    docs = read_sample_rows(data_dirs["sf0.01"], "documents", "doc_id", "text")
    items = read_sample_rows(data_dirs["sf0.01"], "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, is_contaminated in reference_contamination_report(
            docs, items
        )
    ]

    assert any(row[-1] for row in expected)
    assert sort_rows(
        jobs.find_benchmark_passages(spark, data_dirs["sf0.01"]).drop("n_near")
    ) == sort_rows(expected)


def test_matches_small_vocabulary_across_segments_and_blocks(spark):
    rng = random.Random(1)

    def make_text(max_words):
        return " ".join(
            rng.choices(["a", "B", "É", "é,", "7"], k=rng.randint(0, max_words))
        )

    docs = [(doc_id, make_text(60)) for doc_id in range(80)] + EDGE_CASE_ROWS
    items = [(item_id, make_text(9)) for item_id in range(12)]
    items += [
        (None, generate_text(904, 5)),
        (3, generate_text(905, 12)),
        (20, None),
        (21, "--"),
        (22, "X" * 20_000),
    ]
    items += [(23, " ".join(generate_text(907, 150_000).split()[-4:]))] * 2

    index_df = decontamination.build_index(
        documents(spark, docs), segment_bytes=500_000
    )
    report_df = decontamination.measure_contamination(
        index_df, table(spark, ITEM_SCHEMA, items), window=4
    )
    multi_block_df, single_block_df = (
        decontamination.find_matches(
            index_df, table(spark, ITEM_SCHEMA, items), 4, block_bytes=size
        )
        for size in (8_000, 1_000_000)
    )

    assert sort_rows(report_df.select(REPORT_COLUMNS)) == sort_rows(
        reference_contamination_report(docs, items, 4)
    )
    assert sort_rows(multi_block_df) == sort_rows(single_block_df)


def test_proximity_matches_respect_word_order_slop_and_document_boundaries(spark):
    docs = [
        (1, "so one two three four five"),
        (2, "one and two three then four"),
        (3, "one and two and three and four"),
        (4, "two one three four"),
        (5, "ends with one two"),
        (6, "three four begin this"),
    ]
    index_df = decontamination.build_index(documents(spark, docs).coalesce(1))
    items_df = table(spark, ITEM_SCHEMA, [(7, "One, two; three four.")])

    matches_df = decontamination.find_matches(index_df, items_df, slop=2).drop(
        "segment", "doc_no"
    )
    report_df = decontamination.measure_contamination(index_df, items_df).filter(
        "n_near > 0"
    )

    assert sort_rows(matches_df) == [(1, "7", 1, 5, True), (2, "7", 0, 6, False)]
    assert sort_rows(report_df.select("doc_id", "n_hit", "n_near", "contaminated")) == [
        (1, 4, 4, True),
        (2, 0, 6, False),
    ]


def test_saved_index_can_be_reloaded_and_searched(spark, tmp_path):
    decontamination.build_index(
        documents(spark, [(1, "red green blue")]), str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))

    report_df = decontamination.measure_contamination(
        index_df, table(spark, ITEM_SCHEMA, [(5, "green")])
    )

    assert sort_rows(report_df.select(REPORT_COLUMNS)) == [(1, 3, 1, ["5"], True)]


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "word")]), ([(1, None), (2, "word")], [])]
)
def test_empty_corpus_or_benchmark_drops_no_documents(spark, docs, items):
    docs_df = documents(spark, docs)

    assert sort_rows(
        decontamination.drop_contaminated(docs_df, table(spark, ITEM_SCHEMA, items))
    ) == sort_rows(docs_df)
