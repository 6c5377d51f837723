import hashlib
import itertools
import struct
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm import bpe, jobs
from landfall.llm.token_codec import TokenCodec
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    read_sample_rows,
    table,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\x1c",
    "the",
    "Ing",
    "'s",
    "'",
    "12",
    "?!",
    "é",
    "\u0301",
    "Σ",
    "漢",
    "😀",
    "<|endoftext|>",
]


@cache
def library(name):
    return Tokenizer.from_str(bpe.read_tokenizer(name))


@cache
def codec(name):
    return TokenCodec(bpe.read_tokenizer(name))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_sample_corpus_matches_tokenizers_library(spark, data_dirs):
    expected = []
    for doc_id, text in read_sample_rows(
        data_dirs["sf0.01"], "documents", "doc_id", "text"
    ):
        ids = reference_token_ids(TOKENIZER_FILES[0], text)
        decoded = (
            library(TOKENIZER_FILES[0]).decode(ids, skip_special_tokens=False).encode()
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(data).hexdigest()
                    for data in (pack_token_ids(ids), decoded)
                ),
            )
        )

    assert sort_rows(jobs.encode_and_decode(spark, data_dirs["sf0.01"])) == sort_rows(
        expected
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    atoms=st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=60),
    cuts=st.sets(st.integers(1, 120)),
)
def test_joined_chunks_match_reference_for_any_chunk_boundaries(name, atoms, cuts):
    text, token_codec = "".join(atoms), codec(name)
    boundaries = sorted(
        {len(text[:offset].encode()) for offset in (0, *cuts, len(text))}
    )
    chunks = [
        (start, end, token_codec.encode(text.encode()[start:end]))
        for start, end in itertools.pairwise(boundaries)
    ]

    assert token_codec.join(text.encode(), chunks) == pack_token_ids(
        reference_token_ids(name, text)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_on_shared_passages_and_edge_cases(
    spark, name
):
    passage = " ".join(
        f"{word}{TEXT_FRAGMENTS[i % len(TEXT_FRAGMENTS)]}"
        for i, word in enumerate(generate_text(1, 400).split())
    )
    rows = [
        (n, generate_text(n, n) + passage[n:] + generate_text(-n, 3)) for n in range(20)
    ]
    rows += [
        (20, passage * 3),
        (21, "漢字" * 2000),
        (22, "漢字" * 2000),
        *EDGE_CASE_ROWS,
    ]
    expected = [(doc_id, reference_token_ids(name, text)) for doc_id, text in rows]

    encoded_df = bpe.encode_documents(
        documents(spark, rows), bpe.read_tokenizer(name), chunk_bytes=64
    )
    decoded_df = bpe.decode_documents(encoded_df, bpe.read_tokenizer(name))

    assert sort_rows(encoded_df.select("doc_id", "ids")) == sort_rows(expected)
    assert sort_rows(decoded_df) == sort_rows(
        (doc_id, library(name).decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )


def test_chunking_is_shift_resistant(spark):
    passage = generate_text(2, 5000)
    chunks = bpe.chunk_documents(
        documents(spark, [(1, passage), (2, f"shifted by this {passage}")])
    ).collect()

    digests, shifted_digests = (
        {bytes(chunk.digest) for chunk in chunks if chunk.doc_order == n}
        for n in (1, 2)
    )
    assert len(digests) > 30 and len(digests - shifted_digests) <= 2


def test_handles_empty_input_and_null_token_ids(spark):
    tokenizer = bpe.read_tokenizer(TOKENIZER_FILES[0])
    null_ids_df = table(spark, "doc_id long, ids array<int>", [(1, None), (2, [None])])

    assert bpe.encode_documents(documents(spark, []), tokenizer).isEmpty()
    assert sort_rows(bpe.decode_documents(null_ids_df, tokenizer)) == [(1, ""), (2, "")]
