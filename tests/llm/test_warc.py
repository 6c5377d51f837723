"""Tests for WARC archiving. All pages and records are synthetic; some are deliberately corrupt."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PySparkException

from landfall.llm import jobs, warc, warc_files
from tests.llm.support import sort_rows, read_sample_rows, table

PAGE_SCHEMA = "page_id long, url string, html string"


def reference_page_metadata(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        ]
        canonical_id = min(matching_ids, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )


def run_archive_job(spark, folder, pages):
    table(spark, PAGE_SCHEMA, pages).write.parquet((folder / "pages.parquet").path)
    return jobs.archive_pages(spark, folder.path, folder.path)


def record(fields: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%scontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


def iter_gzip_members(folder):
    for path in folder.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_sample_pages_round_trip(spark, data_dirs):
    pages = read_sample_rows(data_dirs["sf0.01"], "pages", "page_id", "url", "html")

    assert sort_rows(
        jobs.archive_pages(spark, data_dirs["sf0.01"]).drop("url")
    ) == sort_rows(reference_page_metadata(pages))


def test_deduplicates_payloads_and_round_trips_edge_case_pages(spark, folder, tmp_path):
    pages = [
        (5, "http://a.example/", "<p>é😀</p>"),
        (-3, "http://b.example/\r\nWARC-Type: revisit", "<p>é😀</p>"),
        (None, None, "<p>é😀</p>"),
        (None, "", "only this one"),
        (6, "http://c.example/", None),
        (7, "http://c.example/", ""),
        *[(8, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00")]
        * 2,
        (8, "http://d.example/", "another page with that id"),
        (9, "http://e.example/", "long " * 3_500_000),
    ]

    actual = run_archive_job(spark, folder, pages).collect()

    assert sort_rows(tuple(row)[:-1] for row in actual) == sort_rows(
        reference_page_metadata(pages)
    )
    assert "http://b.example/%0D%0AWARC-Type:%20revisit" in {row.url for row in actual}
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 6
    assert sum(
        member.startswith(b"WARC/1.1\r\n")
        for member in iter_gzip_members(tmp_path / "warc")
    ) == len(pages)


def test_payloads_below_min_revisit_bytes_are_stored_as_responses(spark, folder):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    archive = warc.ContentArchive(folder / "archive")

    archive.store_pages(table(spark, PAGE_SCHEMA, pages), min_revisit_bytes=3)

    metadata_df = warc.extract_page_metadata(archive.records()).select(
        "page_id", "payload_bytes", "refers_to"
    )
    assert sort_rows(metadata_df) == [
        (1, 2, None),
        (2, 2, None),
        (3, 3, None),
        (4, 3, 3),
    ]


def test_external_warc_files_round_trip_byte_for_byte(spark, folder, tmp_path):
    image = bytes(range(256)) * 4
    records = [
        record(b"WARC-Type: warcinfo\r\nX-Odd:\t\xff\r\n", b"software: none\r\n\r\n"),
        record(
            b"Content-Type: application/http\r\n",
            b"HTTP/1.0 200 OK\r\nServer: a\r\n\r\n" + image,
        ),
        record(
            b"Content-Type: application/http\r\n",
            b"HTTP/1.0 200 OK\r\nServer: b\r\n\r\n" + image,
        ),
        record(b"WARC-Type: resource\r\n", image),
        record(b"", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(records))
    (tmp_path / "in/packed.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    archive = warc.ContentArchive(folder / "archive")

    archive.store_records(warc_files.read_warc(folder / "in"))
    warc_files.write_warc(archive.records(), folder / "out")

    assert sorted(iter_gzip_members(tmp_path / "out")) == sorted(records * 2)
    assert (
        spark.read.parquet(str(tmp_path / "archive/payloads"))
        .filter("length(payload) = 1024")
        .count()
        == 1
    )


def test_raises_on_corrupt_payload_or_truncated_record(spark, folder, tmp_path):
    archive = warc.ContentArchive(folder / "archive")
    content_hash = hashlib.sha256(b"right").digest()
    table(spark, "header binary, address binary", [(b"", content_hash)]).write.parquet(
        str(tmp_path / "archive/headers")
    )
    table(
        spark, "address binary, payload binary", [(content_hash, b"wrong")]
    ).write.parquet(str(tmp_path / "archive/payloads"))
    (tmp_path / "in").mkdir()
    (tmp_path / "in/cut.warc").write_bytes(record(b"", b"some block")[:-7])

    with pytest.raises(PySparkException, match="lost or damaged"):
        archive.records().collect()
    with pytest.raises(PySparkException, match="malformed WARC record"):
        warc_files.read_warc(folder / "in").collect()


def test_empty_input_produces_empty_archive(spark, folder):
    assert run_archive_job(spark, folder, []).isEmpty()
