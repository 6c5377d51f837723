"""Task-local tokenizer wrapper that encodes text chunks, merges their ids exactly, and decodes.

Texts are UTF-8 bytes, and ids are packed as little-endian unsigned 32-bit integers.
"""

import struct
from collections.abc import Callable, Iterable
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

_MAX_CACHED_WORDS = 600_000
_MAX_WORD_BYTES = 64

type Piece = tuple[int, int, bytes]


class TokenCodec:
    """A tokenizer loaded from JSON that encodes without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = (
            _WordCache(self._tokenize) if self._only_separates_at_blanks() else None
        )

    def encode(self, text: bytes) -> bytes:
        if self._words is None:
            return self._tokenize(text)
        return b"".join(map(self._words.__getitem__, text.split()))

    def join(self, text: bytes, chunks: Iterable[Piece]) -> bytes:
        """Merge the token ids of consecutive (start, end, ids) chunks that cover ``text``.

        A chunk boundary may split a token, so a growing window of words around each boundary is
        re-encoded until the new ids match the existing ones at both ends of the window.
        """
        ids = bytearray()
        for boundary, end, chunk_ids in chunks:
            context_words = 1
            while (
                boundary
                and (
                    repair := self._repair(
                        text, boundary, end, context_words, ids, chunk_ids
                    )
                )
                is None
            ):
                context_words *= 2
            n_before, boundary_ids, n_after = repair if boundary else (0, b"", 0)
            del ids[len(ids) - n_before :]
            ids += boundary_ids + chunk_ids[n_after:]
        return bytes(ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids, including special tokens."""
        if self._tokenizer.decoder is not None:
            texts = [
                self._tokenizer.decode(row_ids, skip_special_tokens=False)
                for row_ids in ids.to_pylist()
            ]
            return pa.array(texts, pa.string())
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self._vocabulary.take(ids.values)
        )
        return pc.binary_join(tokens, " ")

    def _repair(
        self,
        text: bytes,
        boundary: int,
        end: int,
        context_words: int,
        left_ids: bytearray,
        right_ids: bytes,
    ) -> tuple[int, bytes, int] | None:
        """Re-encode ``context_words`` whole words on each side of a chunk boundary.

        Returns (bytes to drop on the left, replacement ids, bytes to drop on the right), or None if
        more context is needed.
        """
        left, right = boundary, boundary - 1
        for _ in range(context_words + 1):
            left = max(text.rfind(b" ", 0, left), 0)
            right = (
                next_space
                if (next_space := text.find(b" ", right + 1, end)) >= 0
                else end
            )
        tail = self.encode(text[left:boundary])
        head = self.encode(text[boundary:right])
        boundary_ids = self.encode(text[left:right])
        left_matches = (
            tail
            and left_ids.endswith(tail)
            and boundary_ids.startswith(tail[:ID_BYTES])
        )
        right_matches = (
            head
            and right_ids.startswith(head)
            and boundary_ids.endswith(head[-ID_BYTES:])
        )
        if (left_matches or left == 0) and (right_matches or right == end):
            return len(tail), boundary_ids, len(head)
        return None

    def _tokenize(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _only_separates_at_blanks(self) -> bool:
        """Check whether whitespace is only a delimiter, so words can be encoded independently."""
        probe = b" One  word\tand\n\nit's\r\n12 3 , .\x0b\x0cnext "
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        per_word_ids = b"".join(map(self._tokenize, probe.split()))
        return self._tokenize(probe) == per_word_ids and all(
            token.content.split() == [token.content] for token in added_tokens
        )

    @cached_property
    def _vocabulary(self) -> pa.Array:
        size = max(self._tokenizer.get_vocab().values()) + 1
        return pa.array(map(self._tokenizer.id_to_token, range(size)), pa.string())


class _WordCache(dict):
    """A cache of token ids for short words, cleared when full."""

    def __init__(self, tokenize: Callable[[bytes], bytes]):
        super().__init__()
        self._tokenize = tokenize

    def __missing__(self, word: bytes) -> bytes:
        ids = self._tokenize(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_WORD_BYTES:
            self[word] = ids
        return ids
