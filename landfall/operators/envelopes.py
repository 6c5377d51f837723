"""Parse raw CDC messages into change rows.

Each message contains one JSON envelope with a database, table and change type. The objects in its
``data`` array are the change rows; ``old`` holds the pre-update values at the same positions.

Parsing dominates the cost of most jobs, so each message is parsed once, directly into the form the
job needs: :func:`change_rows` reads some or all fields as strings, and :func:`extract_json_rows`
keeps each row as JSON, preserving numbers and nested values.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import json_text, routing
from landfall.functions.columns import (
    evaluate_once,
    prepend_key_hash,
    with_column_no_pushdown,
)
from landfall.functions.times import nullify_invalid_millis
from landfall.operators.merge import KEY, VERSION

MESSAGE_ID_COLUMNS = ("topic", "msg_partition", "msg_offset")
CHANGE_ID_COLUMNS = (*MESSAGE_ID_COLUMNS, "row_pos")
ARRIVAL_ORDER = ("msg_time", *CHANGE_ID_COLUMNS)
COMMIT_ORDER = ("commit_ms", "sent_ms", *ARRIVAL_ORDER)
TABLE = ("db_name", "tbl_name")
ROW_KEY = (*TABLE, KEY)

# Pass instead of a list of field names to read every field into a map.
ALL_FIELDS = None

# Envelope fields: es is the source commit time and ts is the send time.
_HEADER_SCHEMA = "database:string,table:string,type:string,es:bigint,ts:bigint,isDdl:boolean,sql:string"
# Record key format: <database>.<table>:<id>.
_RECORD_KEY_PATTERN = r"(?s)\A([^.]+)\.([^:]+):(.*)\z"


def decode(
    messages: DataFrame, fields: Sequence[str] | None = (), with_old: bool = False
) -> DataFrame:
    """Parse each message's envelope into columns. Malformed input never fails the job.

    ``well_formed`` is true if the value is valid UTF-8 containing exactly one JSON object;
    otherwise the other new columns are null. ``db_name``, ``tbl_name`` and ``change_type`` default
    to ``none``, and ``is_named`` is true if both database and table are present. A field of the
    wrong type is parsed as null.

    ``data`` holds each object's id, updatetime and requested ``fields`` as strings, and null for
    non-object elements. If ``with_old`` is set, ``old`` holds a string map for each of its objects.
    """
    element_types = {"data": build_row_schema(fields)}
    if with_old:
        element_types["old"] = json_text.TEXT_MAP_TYPE
    return _with_envelope(
        messages, _parse_envelope_with_fields(**element_types), list(element_types)
    )


def decode_as_json(messages: DataFrame) -> DataFrame:
    """Like :func:`decode`, but ``data`` holds the JSON text of each non-null element."""
    return _with_envelope(messages, _parse_envelope_with_json(), ["data"])


def change_rows(
    messages: DataFrame,
    tables: Sequence[tuple[str, str]] = (),
    types: Sequence[str] = (),
    fields: Sequence[str] | None = (),
    with_old: bool = False,
) -> DataFrame:
    """Return one row per change with its envelope columns, optionally filtered by table and type.

    ``tables`` holds (database, table) pairs. Each row has its ``id``, ``updatetime`` and requested
    ``fields``, plus the pre-update ``old_fields`` if ``with_old`` is set. ``row_pos`` is the
    zero-based index in ``data``, counting non-object elements too.
    """
    envelopes = decode(_prefilter_messages(messages, tables, types), fields, with_old)
    arrays = [F.col("data").alias("fields")]
    if with_old:
        arrays.append(F.coalesce("old", F.array()).alias("old_fields"))
    # Zip before exploding to avoid copying a long ``old`` array into every row of its message.
    return (
        _filter_envelopes(envelopes, tables, types)
        .select("*", F.posexplode(F.arrays_zip(*arrays)).alias("row_pos", "_row"))
        .select("*", "_row.*")
        .filter(F.col("fields").isNotNull())
        .select("*", field(KEY), field(VERSION))
        .drop("msg_value", "data", "old", "_row")
    )


def extract_json_rows(
    messages: DataFrame,
    tables: Sequence[tuple[str, str]] = (),
    types: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`change_rows`, but return each full row as ``row_json`` instead of fields."""
    envelopes = decode_as_json(_prefilter_messages(messages, tables, types))
    return explode_json(_filter_envelopes(envelopes, tables, types))


def explode_json(envelopes: DataFrame) -> DataFrame:
    """Explode :func:`decode_as_json` output into a ``row_pos`` and ``row_json`` per change row."""
    return (
        envelopes.select("*", F.posexplode("data").alias("row_pos", "row_json"))
        .filter(json_text.is_object(F.col("row_json")))
        .drop("msg_value", "data")
    )


def with_key_and_version(df: DataFrame) -> DataFrame:
    """Add ``id`` and ``updatetime`` columns extracted from ``row_json``."""
    lossless_json = json_text.preserve_number_literals(F.col("row_json"))
    return df.select("*", F.json_tuple(lossless_json, KEY, VERSION).alias(KEY, VERSION))


def with_fields(df: DataFrame) -> DataFrame:
    """Add a ``fields`` column with all fields of ``row_json`` as a string map."""
    return with_column_no_pushdown(
        df, "fields", json_text.extract_text_fields(F.col("row_json"))
    )


def filter_keyed_changes(df: DataFrame) -> DataFrame:
    """Keep the inserts, updates and deletes that have a database, table and ``id``."""
    is_change = F.col("change_type").isin(*routing.ROW_CHANGE_TYPES)
    return df.filter(is_change & F.col("is_named") & F.col(KEY).isNotNull())


def build_row_schema(fields: Sequence[str] | None) -> str:
    """Build the DDL type for a row's id, updatetime and requested ``fields`` as strings."""
    return json_text.build_text_schema(
        None if fields is ALL_FIELDS else [KEY, VERSION, *fields]
    )


def field(name: str) -> Column:
    """Select one of a change row's ``fields``; null if it is absent."""
    return F.col("fields")[name].alias(name)


def row_count() -> Column:
    """Count the change rows in a message parsed by :func:`decode`."""
    return F.coalesce(F.array_size(F.array_compact("data")), F.lit(0))


def has_unreadable_rows() -> Column:
    """Check whether a decoded message is malformed or has a non-array ``data`` value."""
    data_text = F.from_json(F.col("msg_value").cast("string"), "data string")["data"]
    return ~F.col("well_formed") | (F.col("data").isNull() & data_text.isNotNull())


def parse_record_key() -> list[Column]:
    """Parse the first row's database, table and id from ``msg_key``; nulls if it is invalid."""
    key = F.try_validate_utf8(F.col("msg_key").cast("string"))
    parts = (
        F.get(F.regexp_extract_all(key, F.lit(_RECORD_KEY_PATTERN), group), 0)
        for group in (1, 2, 3)
    )
    return [part.alias(name) for part, name in zip(parts, ROW_KEY)]


def parse_declared_key() -> Column:
    """Parse a well-formed message's ``pkNames``; null unless it is a non-empty list of strings."""
    pk_names, pk_json = (
        F.from_json(_message_text(), f"pkNames {dtype}")["pkNames"]
        for dtype in ("array<string>", "string")
    )
    return evaluate_once(
        pk_names,
        lambda x: F.when(
            (F.size(x) > 0) & (F.to_json(F.array_compact(x)) == pk_json), x
        ),
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages with byte-identical values, keeping the earliest arrival."""
    return (
        messages.groupBy(*prepend_key_hash("msg_value"))
        .agg(F.min(F.struct("msg_time", *MESSAGE_ID_COLUMNS)).alias("first"))
        .select("msg_value", "first.*")
    )


def with_digest(messages: DataFrame) -> DataFrame:
    """Add the SHA-256 ``digest`` of each value, used to detect redelivered messages."""
    return messages.withColumn("digest", F.unhex(F.sha2("msg_value", 256)))


def _prefilter_messages(
    messages: DataFrame, tables: Sequence[tuple[str, str]], types: Sequence[str]
) -> DataFrame:
    """Before parsing, drop messages whose raw text cannot match the requested tables and types."""
    for search_terms in ([table for _, table in tables], types):
        if search_terms:
            messages = messages.filter(
                json_text.may_contain_strings(
                    F.col("msg_value").cast("string"), search_terms
                )
            )
    return messages


def _filter_envelopes(
    envelopes: DataFrame, tables: Sequence[tuple[str, str]], types: Sequence[str]
) -> DataFrame:
    if tables:
        envelopes = envelopes.filter(F.col("is_named") & routing.is_source_in(tables))
    return envelopes.filter(F.col("change_type").isin(*types)) if types else envelopes


def _with_envelope(
    messages: DataFrame, envelope: Column, array_names: Sequence[str]
) -> DataFrame:
    parsed = with_column_no_pushdown(messages, "_envelope", envelope)
    columns = [*_header_columns(), *(f"_envelope.{name}" for name in array_names)]
    return parsed.select(*messages.columns, *columns).withColumn(
        "stage_key", routing.stage_key()
    )


def _message_text() -> Column:
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


@cache
def _parse_envelope_with_fields(**element_types: str) -> Column:
    def parse_objects(name: str) -> Column:
        dtype = element_types[name]
        return F.transform(
            json_text.extract_array_elements(_message_text(), name),
            lambda x: F.when(
                json_text.is_object(x), json_text.extract_text_fields(x, dtype)
            ),
        )

    arrays_ddl = ",".join(
        f"{name}:array<{dtype}>" for name, dtype in element_types.items()
    )
    parsed = json_text.parse_json_strict(
        _message_text(), f"struct<{_HEADER_SCHEMA},{arrays_ddl}>"
    )
    fast_path = F.when(
        ~json_text.may_contain_float(F.col("msg_value").cast("string")), parsed
    )
    return _with_fallback_parse(
        fast_path, {name: parse_objects(name) for name in element_types}
    )


@cache
def _parse_envelope_with_json() -> Column:
    """Parse the envelope in a single pass, falling back when the result could be lossy.

    The single-pass parse unquotes string elements, which can make them look like objects, and it
    may lose precision on fractional numbers.
    """
    raw = F.col("msg_value").cast("string")

    def keep_if_lossless(envelope: Column) -> Column:
        data = envelope["data"]
        is_exact = raw.contains(F.concat_ws(",", data)) | ~json_text.may_contain_float(
            raw
        )
        return F.when(
            data.isNull() | (F.forall(data, json_text.is_object) & is_exact), envelope
        )

    parsed = json_text.parse_json_strict(
        _message_text(), f"struct<{_HEADER_SCHEMA},data:array<string>>"
    )
    fast_path = evaluate_once(
        F.when(~json_text.may_contain_quoted_object(raw), parsed), keep_if_lossless
    )
    return _with_fallback_parse(
        fast_path, {"data": json_text.extract_array_elements(_message_text(), "data")}
    )


def _with_fallback_parse(fast_path: Column, arrays: dict[str, Column]) -> Column:
    """Fall back to parsing header and arrays separately for rare envelopes with unusual types."""
    fallback = F.from_json(_message_text(), f"struct<{_HEADER_SCHEMA}>")
    for name, elements in arrays.items():
        fallback = fallback.withField(name, elements)
    return F.coalesce(
        fast_path, F.when(json_text.is_json_object(_message_text()), fallback)
    )


@cache
def _header_columns() -> tuple[Column, ...]:
    envelope = F.col("_envelope")
    columns = {
        "db_name": routing.fill_missing_name(envelope["database"]),
        "tbl_name": routing.fill_missing_name(envelope["table"]),
        "change_type": routing.fill_missing_name(envelope["type"]),
        "is_named": (
            (envelope["database"] != "") & (envelope["table"] != "")
        ).eqNullSafe(True),
        "commit_ms": nullify_invalid_millis(envelope["es"]),
        "sent_ms": nullify_invalid_millis(envelope["ts"]),
        "is_ddl": envelope["isDdl"],
        "sql_text": envelope["sql"],
    }
    well_formed = envelope.isNotNull()
    return (
        well_formed.alias("well_formed"),
        *(F.when(well_formed, value).alias(name) for name, value in columns.items()),
    )
