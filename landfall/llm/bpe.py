"""Byte-pair encoding (BPE) of a corpus, deduplicating work on text shared across documents.

Content-defined chunking with a rolling hash splits a passage into the same chunks regardless of its
position. Duplicate chunks are encoded once, at their first occurrence, and joined back to the other
occurrences. The gaps are encoded per document, and tokens at chunk boundaries are then repaired.
"""

import itertools
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import arrays, corpus
from landfall.llm.corpus import DOCUMENT_KEY_COLUMNS, stored
from landfall.llm.token_codec import ID_BYTES, Piece, TokenCodec

CHUNK_BYTES = 512

# Per-byte values for the Gear rolling hash. A byte's contribution is shifted out after 16 bytes.
_GEAR_TABLE = arrays.splitmix64(np.arange(256)).astype(np.uint16)
_KEY_SCHEMA = "doc_order long, text_hash long"


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a ``tokenizers`` definition file from ``directory`` (default: ``$TOKENIZER_DIR``).

    The contents are shipped with the job, so executors do not need access to the directory.
    """
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename),
        encoding="utf-8",
    ) as file:
        return file.read()


def encode_documents(
    docs_df: DataFrame,
    tokenizer: str,
    chunk_bytes: int = CHUNK_BYTES,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Return doc_id, n_tokens and ``ids`` per row, as if ``tokenizer`` had encoded the full text.

    ``ids`` is an array or, if ``packed``, a binary of little-endian unsigned 32-bit integers.
    ``with_decoded`` adds the ``decoded`` column from :func:`decode_documents`. Null text is treated
    as empty. Duplicate rows and rows with a null doc_id are preserved. ``chunk_bytes``, the target
    chunk size, affects performance but never the token IDs.
    """
    spark = docs_df.sparkSession
    get_codec = _broadcast_codec(spark, tokenizer)
    texts_df = docs_df.select(*corpus.id_and_text(), *corpus.document_key())
    shared_df = corpus.materialize_result(
        spark, lambda: _encode_shared_chunks(texts_df, get_codec, chunk_bytes)
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = get_codec()
        encoded = [
            codec.join(text, _encode_gaps(text, pieces or (), codec))
            for text, pieces in zip(_decompress(batch), batch["pieces"].to_pylist())
        ]
        token_counts = np.array([len(id_bytes) // ID_BYTES for id_bytes in encoded])
        ids = arrays.build_list_array(
            np.frombuffer(b"".join(encoded), "<i4"),
            arrays.lengths_to_offsets(token_counts),
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": token_counts,
            "ids": pa.array(encoded, pa.binary()) if packed else ids,
        }
        return pa.record_batch(
            columns | {"decoded": codec.decode(ids)} if with_decoded else columns
        )

    schema = f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    schema += ", decoded string" if with_decoded else ""
    return corpus.map_arrow_slices(
        _compress(texts_df).join(shared_df, DOCUMENT_KEY_COLUMNS, "left"),
        encode_batch,
        schema,
    )


def decode_documents(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each ``ids`` array, returning doc_id and ``decoded``. Null token IDs are skipped."""
    get_codec = _broadcast_codec(encoded_df.sparkSession, tokenizer)

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = arrays.build_list_array(*arrays.flatten_list_array(batch["ids"]))
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "decoded": get_codec().decode(ids)}
        )

    ids = F.array_compact(F.col("ids").cast("array<int>")).alias("ids")
    tokens_df = encoded_df.select(F.col("doc_id").cast("long"), ids)
    return corpus.map_arrow_slices(
        tokens_df, decode_batch, "doc_id long, decoded string"
    )


def chunk_documents(docs_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return the document key, byte range and 128-bit ``digest`` of each reusable chunk.

    Chunks that are short or have few words are skipped, since boundary repair would re-encode them
    in full anyway. They become part of the gaps that are encoded per document.
    """

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.utf8_bytes(batch["text"])
        boundaries = np.union1d(_find_chunk_boundaries(data, chunk_bytes), offsets)
        text = data.tobytes()
        ranges = [
            (start, end)
            for start, end in itertools.pairwise(boundaries.tolist())
            if end - start >= chunk_bytes // 4 and text.count(b" ", start, end) > 4
        ]
        digests = [xxhash.xxh3_128_digest(text[start:end]) for start, end in ranges]
        starts, ends = np.array(ranges, np.int64).reshape(-1, 2).T
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        return (
            batch.select(DOCUMENT_KEY_COLUMNS)
            .take(row_indices)
            .append_column("start", pa.array(starts - offsets[row_indices], pa.int32()))
            .append_column("end", pa.array(ends - offsets[row_indices], pa.int32()))
            .append_column("digest", pa.array(digests, pa.binary()))
        )

    texts_df = docs_df.select(*corpus.document_key(), F.col("text").cast("string"))
    return corpus.map_arrow_slices(
        texts_df, chunk_batch, f"{_KEY_SCHEMA}, start int, end int, digest binary"
    )


def _find_chunk_boundaries(data: np.ndarray, chunk_bytes: int) -> np.ndarray:
    """Split after bytes whose rolling hash is within the threshold, except inside a character."""
    hashes = _GEAR_TABLE[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    boundaries = np.flatnonzero(hashes[:-1] <= 0xFFFF // chunk_bytes) + 1
    return boundaries[data[boundaries] & 0xC0 != 0x80]


def _encode_shared_chunks(
    texts_df: DataFrame, get_codec: Callable[[], TokenCodec], chunk_bytes: int
) -> DataFrame:
    """Encode each duplicate chunk once and return ``pieces`` (start, end, ids) per document."""
    chunks_df = stored(chunk_documents(texts_df, chunk_bytes))
    first_occurrence = F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "start", "end")).alias(
        "first"
    )
    shared_df = (
        chunks_df.groupBy("digest")
        .agg(first_occurrence, F.count("*").alias("count"))
        .filter("count > 1")
    )
    chunks_by_doc = shared_df.select("digest", "first.*").groupBy(*DOCUMENT_KEY_COLUMNS)
    chunks_by_doc = stored(
        chunks_by_doc.agg(
            F.collect_list(F.struct("digest", "start", "end")).alias("chunks")
        )
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = get_codec()
        ids = [
            codec.encode(text[chunk["start"] : chunk["end"]])
            for text, chunks in zip(_decompress(batch), batch["chunks"].to_pylist())
            for chunk in chunks
        ]
        digests = batch["chunks"].flatten().field("digest")
        return pa.record_batch({"digest": digests, "ids": pa.array(ids, pa.binary())})

    source_docs_df = (
        _compress(texts_df)
        .join(chunks_by_doc, DOCUMENT_KEY_COLUMNS)
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
    )
    encoded_df = stored(
        corpus.map_arrow_slices(
            source_docs_df, encode_batch, "digest binary, ids binary"
        )
    )
    pieces = F.sort_array(F.collect_set(F.struct("start", "end", "ids"))).alias(
        "pieces"
    )
    return (
        chunks_df.join(encoded_df, "digest").groupBy(*DOCUMENT_KEY_COLUMNS).agg(pieces)
    )


def _encode_gaps(
    text: bytes, shared_pieces: list[dict], codec: TokenCodec
) -> Iterator[Piece]:
    offset = 0
    for piece in shared_pieces:
        if piece["start"] > offset:
            yield offset, piece["start"], codec.encode(text[offset : piece["start"]])
        yield piece["start"], piece["end"], piece["ids"]
        offset = piece["end"]
    if offset < len(text):
        yield offset, len(text), codec.encode(text[offset:])


def _compress(texts_df: DataFrame) -> DataFrame:
    """Compress text with Zstandard before joins; it is about a third smaller than Spark's LZ4."""

    def compress_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw_texts = batch["text"].fill_null("").cast(pa.binary()).to_pylist()
        frames = pa.array(
            map(zstandard.ZstdCompressor(level=1).compress, raw_texts), pa.binary()
        )
        return batch.drop_columns("text").append_column("frame", frames)

    return corpus.map_arrow_slices(
        texts_df, compress_batch, f"doc_id long, {_KEY_SCHEMA}, frame binary"
    )


def _decompress(batch: pa.RecordBatch) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, batch["frame"].to_pylist())


def _broadcast_codec(spark: SparkSession, tokenizer: str) -> Callable[[], TokenCodec]:
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer)
    return lambda: _get_cached_codec(tokenizer_broadcast.value)


@lru_cache(maxsize=1)
def _get_cached_codec(tokenizer: str) -> TokenCodec:
    """Cache one codec per worker so that it and its word cache are reused across tasks."""
    return TokenCodec(tokenizer)
