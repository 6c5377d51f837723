"""Encode staging keys as directory names and decode them on read.

Spark percent-escapes characters such as ``/`` in partition directory names. A key that is not a
valid directory name is written to ``key=long_<SHA-256 of key>``. Each line in that directory is
prefixed with the hex-encoded original key and a space, so key and line are always written together.
"""

import hashlib
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHED_PREFIX = "long_"
# File systems limit names to 255 bytes. The remaining bytes are reserved for the key's prefix.
MAX_NAME_BYTES = 240

_HASHED_LENGTH = len(HASHED_PREFIX) + 64


def table_folder_name(name: str) -> str:
    """Escape a table name for use as a directory name, falling back to a hash if needed."""
    escaped = "".join(quote(char, safe="") if char.isascii() else char for char in name)
    if len(escaped.encode()) <= MAX_NAME_BYTES and not name.startswith(HASHED_PREFIX):
        return escaped
    return HASHED_PREFIX + hashlib.sha256(name.encode()).hexdigest()


def is_valid_escaped_key(key: Column) -> Column:
    """Check whether a key is a valid directory name once escaped; each escape takes three bytes."""
    num_bytes = F.octet_length(key)
    num_special = F.regexp_count(key, F.lit(r"[\p{ASCII}&&[^\w.-]]"))
    fits_limit = (3 * num_bytes <= MAX_NAME_BYTES) | (
        num_bytes + 2 * num_special <= MAX_NAME_BYTES
    )
    return fits_limit & (num_bytes > 0) & ~key.contains("\0") & ~_is_hashed(key)


def is_valid_raw_key(key: Column) -> Column:
    """Check whether ``key=<key>`` is a valid Hadoop directory name without escaping."""
    return (
        (F.octet_length(key) <= 251) & ~key.rlike(r"[/:\p{Cntrl}]") & ~_is_hashed(key)
    )


def encode_staged_line(key: Column, line: Column, is_valid: Column) -> list[Column]:
    """Return the partition ``key`` and ``line_text`` columns to write, hashing invalid keys."""
    hashed_key = F.concat(F.lit(HASHED_PREFIX), F.sha2(key, 256))
    return [
        F.when(is_valid, key).otherwise(hashed_key).alias("key"),
        F.when(is_valid, line)
        .otherwise(F.concat(F.hex(key), F.lit(" "), line))
        .alias("line_text"),
    ]


def encode_partitioned_line() -> list[Column]:
    """Apply :func:`encode_staged_line` to ``stage_key`` and ``line_text``; Spark escapes keys."""
    key = F.col("stage_key")
    return encode_staged_line(key, F.col("line_text"), is_valid_escaped_key(key))


def decode_staged_line(folder: Column, line: Column) -> dict[str, Column]:
    """Invert :func:`encode_staged_line`. ``folder_key`` is as written; ``stage_key`` unescaped."""
    is_hashed = _is_hashed(folder)
    hex_key = F.substring_index(line, " ", 1)
    embedded_key = F.when(is_hashed, F.unhex(hex_key).cast("string"))
    return {
        "folder_key": embedded_key.otherwise(folder),
        "stage_key": embedded_key.otherwise(unescape(folder)),
        "line_text": F.when(is_hashed, F.substr(line, F.length(hex_key) + 2)).otherwise(
            line
        ),
    }


def unescape(name: Column) -> Column:
    """Decode percent-escapes, preserving ``+`` and any ``%`` that does not start a valid escape."""
    url_encoded = F.replace(
        F.regexp_replace(name, r"%(?!\p{XDigit}{2})", "%25"), F.lit("+"), F.lit("%2B")
    )
    return F.when(name.contains("%"), F.url_decode(url_encoded)).otherwise(name)


def _is_hashed(name: Column) -> Column:
    return name.startswith(HASHED_PREFIX) & (F.octet_length(name) == _HASHED_LENGTH)
