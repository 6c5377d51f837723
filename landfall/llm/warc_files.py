"""Read and write (header, payload) records as ``.warc.gz`` files.

Reads and writes use Spark's built-in file sources, so they work on any file system Spark supports,
and failed tasks leave no partial files.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm import corpus
from landfall.location import Location

RECORDS_PER_FILE = 5_000

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?i)\r\nContent-Length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?i)\r\nContent-Type:[ \t]*application/http")
_RECORD_ARROW_TYPE = pa.struct({"header": pa.binary(), "payload": pa.binary()})
_BATCH_BYTES = 4 << 20


def write_warc(
    records: DataFrame,
    folder: Location,
    records_per_file: int = RECORDS_PER_FILE,
    level: int = 1,
) -> None:
    """Write WARC files to a new folder, one gzip member per record. Nulls are written as empty."""

    def compress_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        members = [
            _gzip_without_last_byte(record, level)
            for record in batch["record"].to_pylist()
        ]
        return pa.record_batch({"member": pa.array(members, pa.binary())})

    parts = (F.coalesce(c, F.lit(b"")) for c in ("header", "payload"))
    serialized = records.select(
        F.concat(*parts, F.lit(_HEADER_TERMINATOR)).alias("record")
    )
    members = corpus.map_arrow_slices(
        serialized, compress_batch, "member binary"
    ).select(F.col("member").cast("string"))
    with folder.drafting_new() as staging:
        members.write.option("maxRecordsPerFile", records_per_file).text(
            staging.path, compression="none", lineSep="\0"
        )
        for name in staging.children("part-"):
            (staging / f"{name.removesuffix('.txt')}.warc.gz").publish(staging / name)


def read_warc(folder: Location) -> DataFrame:
    """Read each record's header and payload from the folder's ``.warc`` and ``.warc.gz`` files.

    A task loads a file's raw bytes into memory and decompresses one record at a time. A truncated
    or malformed record raises an error that includes the file path.
    """
    corpus.ship_library(folder.spark)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for header, payload in _iter_records(content.as_buffer(), path.as_py()):
                    records.append((header, payload))
                    buffered_bytes += len(header) + len(payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(records, _RECORD_ARROW_TYPE)
                        )
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(records, _RECORD_ARROW_TYPE))

    reader = folder.spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(folder.path).select("path", "content")
    return files.mapInArrow(parse_files, "header binary, payload binary")


def _gzip_without_last_byte(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the writer's line separator restores.

    That byte is the most significant byte of the uncompressed size. It is nonzero for records of
    16 MiB or more, so an empty gzip member is appended to provide the trailing zero.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _iter_records(content: pa.Buffer, path: str) -> Iterator[tuple[bytes, bytes]]:
    stream: BinaryIO = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while header := stream.readline():
        while header.startswith(b"WARC/") and (line := stream.readline()):
            header += line
            if line == b"\r\n":
                break
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if (
            not length_match
            or stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR
        ):
            raise ValueError(f"malformed WARC record in {path}")
        http_header, sep, payload = block.partition(_HEADER_TERMINATOR)
        yield (
            (header + http_header + sep, payload)
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else (header, block)
        )
