"""Content-addressed web archive with deduplicated payloads and verbatim record headers.

A *record* is a row with binary ``header`` and ``payload`` columns. The header includes the WARC
fields, the HTTP fields if present, and the blank line that ends each section. The archive consists
of a payload table keyed by SHA-256 and a header table; joining them reconstructs every record byte
for byte. See ``warc_files`` for reading and writing records as files.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.corpus import stored
from landfall.location import Location
from landfall.runtime import temporary_tables

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = "urn:landfall:page:"
_CRLF = "\r\n"
_HEADER_SCHEMA = "header binary, address binary"
_PAYLOAD_SCHEMA = "address binary, payload binary"
# Base-32 alphabets: the one Spark uses for numbers, and the one RFC 4648 uses for bytes.
_BASE32HEX_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


@dataclass(frozen=True)
class ContentArchive:
    """Write-once header and payload tables in ``folder``, published together atomically."""

    folder: Location

    def store_records(self, records: DataFrame) -> None:
        """Archive records, preserving duplicates. Null headers and payloads are stored as empty."""
        header, payload = (
            F.coalesce(c, F.lit(b"")).alias(c) for c in ("header", "payload")
        )
        records = records.select(header, payload)
        address = F.when(F.length("payload") > 0, _content_address(F.col("payload")))
        self._store(
            records.select("header", address.alias("address")),
            records.select("payload"),
        )

    def store_pages(
        self, pages: DataFrame, date: str = UNKNOWN_DATE, min_revisit_bytes: int = 0
    ) -> None:
        """Archive one record per (page_id, url, html) row, with the UTF-8 html as its payload.

        Among rows with identical payloads of at least ``min_revisit_bytes``, the lowest page_id
        becomes a response record and the rest become revisit records. Null ids sort last, and rows
        tied for the lowest id are all responses. Null html is stored as empty and a null url as
        ``about:blank``. Spaces and control characters in a url are percent-encoded to prevent
        header injection.
        """
        payload = F.coalesce(
            F.col("html").cast("string").cast("binary"), F.lit(b"")
        ).alias("payload")
        captures = pages.select(
            F.col("page_id").cast("long"), F.col("url").cast("string"), payload
        )
        digests = captures.select(
            "page_id",
            "url",
            _content_address(F.col("payload")).alias("address"),
            F.sha1("payload").alias("sha1"),
            F.length("payload").alias("size"),
        )
        with temporary_tables(pages.sparkSession):
            digests = stored(digests)
            sort_key = F.struct(F.col("page_id").isNull(), "page_id", "url")
            originals = stored(
                digests.groupBy("address").agg(F.min(sort_key).alias("original"))
            )
            is_revisit = (F.col("size") >= min_revisit_bytes) & ~F.expr(
                "page_id <=> original.page_id"
            )
            headers = digests.join(originals, "address").select(
                _page_header(is_revisit, date).cast("binary").alias("header"),
                F.when(~is_revisit, F.col("address")).alias("address"),
            )
            self._store(headers, captures.select("payload"))

    def records(self) -> DataFrame:
        """Reconstruct all records. A missing payload or a checksum mismatch raises an error."""
        reader = self.folder.spark.read
        headers = reader.schema(_HEADER_SCHEMA).parquet((self.folder / "headers").path)
        payloads = reader.schema(_PAYLOAD_SCHEMA).parquet(
            (self.folder / "payloads").path
        )
        is_valid = _content_address(F.col("payload")) == F.col("address")
        joined = headers.filter("address IS NOT NULL").join(payloads, "address", "left")
        header_only = headers.filter("address IS NULL").select(
            "header", F.lit(b"").alias("payload")
        )
        return joined.select(
            "header", _payload_or_raise(is_valid, "lost or damaged")
        ).unionByName(header_only)

    def _store(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Write both tables, deduplicating payloads within each task before the shuffle.

        A second hash detects address collisions.
        """
        hashed = payloads.select(
            _content_address(F.col("payload")).alias("address"),
            "payload",
            F.xxhash64("payload").alias("check"),
        )
        deduplicated = hashed.groupBy("address").agg(
            F.first("payload").alias("payload"),
            (F.min("check") == F.max("check")).alias("agreed"),
        )
        verified_payload = _payload_or_raise(F.col("agreed"), "colliding")
        with self.folder.drafting_new() as staging:
            stored(
                deduplicated.select("address", verified_payload),
                (staging / "payloads").path,
            )
            stored(headers, (staging / "headers").path)


def header_field(name: str) -> Column:
    """Extract a WARC field from the ``header`` column, or null if it is absent."""
    fields = F.substring_index(F.col("header").cast("string"), _CRLF * 2, 1)
    return F.get(
        F.regexp_extract_all(fields, F.lit(rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)")), 0
    )


def extract_page_metadata(records: DataFrame) -> DataFrame:
    """Return page_id, url, payload_bytes, payload_digest, record_type and refers_to per record.

    Size and SHA-1 are computed from the actual payload. A revisit inherits them from the response
    it refers to, or gets nulls if that response is not in ``records``.
    """
    metadata = records.select(
        header_field("WARC-Record-ID").alias("record_id"),
        header_field("WARC-Target-URI").alias("url"),
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Refers-To").alias("refers_to"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
    )
    metadata = stored(metadata)
    responses = metadata.filter("record_type = 'response'")
    responses = responses.select(
        F.col("record_id").alias("holder"), "payload_bytes", "sha1"
    )
    pages = metadata.drop("payload_bytes", "sha1").withColumn(
        "holder", F.coalesce("refers_to", "record_id")
    )
    return pages.join(stored(responses.distinct()), "holder", "left").select(
        _parse_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        _base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        _parse_page_id(F.col("refers_to")).alias("refers_to"),
        "url",
    )


def _content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _payload_or_raise(is_valid: Column, reason: str) -> Column:
    error = F.raise_error(
        F.concat(F.lit(f"{reason} payload at address "), F.hex("address"))
    )
    return F.when(is_valid, F.col("payload")).otherwise(error).alias("payload")


def _base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to Base32, mapping every ten hex digits to eight characters."""
    groups = (
        F.lpad(F.conv(sha1.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 41, 10)
    )
    return F.translate(F.concat(*groups), _BASE32HEX_DIGITS, _BASE32_DIGITS)


def _record_id(page_id: Column) -> Column:
    id_text = F.coalesce(page_id.cast("string"), F.lit("none"))
    hash_prefix = F.lower(F.hex(F.substring("address", 1, 8)))
    return F.concat(
        F.lit(f"<{_PAGE_URN}"), id_text, F.lit(":"), hash_prefix, F.lit(">")
    )


def _parse_page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+):", 1).try_cast("long")


def _to_target_uri(url: Column) -> Column:
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def percent_encode(character: Column) -> Column:
        return F.when(
            character.rlike(unsafe_pattern), F.concat(F.lit("%"), F.hex(character))
        ).otherwise(character)

    encoded = F.array_join(F.transform(F.split(url, ""), percent_encode), "")
    return F.coalesce(
        F.when(url.rlike(unsafe_pattern), encoded),
        F.nullif(url, F.lit("")),
        F.lit("about:blank"),
    )


def _page_header(is_revisit: Column, date: str) -> Column:
    def format_section(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            F.concat(F.lit(f"{name}: "), col.cast("string"))
            for name, col in fields.items()
        )
        return F.concat_ws(_CRLF, F.lit(first_line), *lines, F.lit(_CRLF))

    size = F.col("size")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": size,
    }
    http_header = format_section("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": _to_target_uri(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original.page_id"))),
        "WARC-Refers-To-Target-URI": F.when(
            is_revisit, _to_target_uri(F.col("original.url"))
        ),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(size),
    }
    return F.concat(format_section("WARC/1.1", warc_fields), http_header)
