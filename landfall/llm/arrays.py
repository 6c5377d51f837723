"""Executor-side array helpers. Nested lists are represented as flat values plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to zero.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 else ord(chr(byte).lower()) if chr(byte).isalnum() else 0
    for byte in range(256)
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values using the SplitMix64 constants."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets, e.g. [2, 3] -> [0, 2, 5]."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list, e.g. [2, 3] -> [0, 0, 1, 1, 1]."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_local_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its list, e.g. [2, 3] -> [0, 1, 0, 1, 2]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges that fit the budget; an oversized item gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield start, end
        start = end


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and per-text offsets into that array.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
    """
    data, text_offsets = utf8_bytes(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(_WORD_TRANSLATION_TABLE), np.uint8
    )
    is_word_byte = normalized != 0
    prev_is_word_byte = np.concatenate(([False], is_word_byte))
    prev_is_word_byte[text_offsets] = False
    is_word_start = is_word_byte & ~prev_is_word_byte[:-1]
    word_bytes = normalized[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), text_offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash non-empty strings to 64 bits by summing bytes with pseudorandom positional weights."""
    if not len(words):
        return np.zeros(0, np.uint64)
    word_bytes, offsets = utf8_bytes(words)
    lengths = np.diff(offsets)
    terms = splitmix64(np.arange(lengths.max()))[lengths_to_local_indices(lengths)]
    terms *= word_bytes
    return splitmix64(np.add.reduceat(terms, offsets[:-1]))


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return values and offsets, inverting :func:`build_list_array`. Null lists count as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
