"""Column expressions for strict JSON parsing."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import evaluate_once, quoted

TEXT_MAP_TYPE = "map<string,string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}
# Sentinel keys are random so that they cannot collide with the input.
_START_MARK = uuid.uuid4().hex
_END_MARK = uuid.uuid4().hex
_STRING_CONTENT_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_STRING_TAG = "'"
_NUMBER_PATTERN = r"[-0-9][-+.0-9eE]*+"
_NUMBER_TAG = "#"


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse exactly one standard JSON value of ``data_type``; return null for any other input.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an envelope with two sentinel keys, which parse as adjacent only if nothing trails the value.
    """
    prefix = f'{{"frame":{{"{_START_MARK}":'
    suffix = f',"{_END_MARK}":null}}}}'
    wrapped = F.concat(F.lit(prefix), text, F.lit(suffix))
    schema = f"frame map<string,{data_type}>, problem string"

    def unwrap(parsed: Column) -> Column:
        keys_match = F.map_keys(parsed["frame"]) == F.lit([_START_MARK, _END_MARK])
        return F.when(
            parsed["problem"].isNull() & keys_match, parsed["frame"][_START_MARK]
        )

    return evaluate_once(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one standard JSON object."""
    return parse_json_strict(text, "struct<>").isNotNull()


def is_object(value_json: Column) -> Column:
    """Check whether a compact JSON value is an object."""
    return value_json.startswith("{")


def may_contain_strings(text: Column, values: Sequence[str]) -> Column:
    """Check, without parsing, whether a JSON string in the text could equal any of ``values``."""
    is_plain = all(char.isalnum() or char in "_-" for value in values for char in value)
    may_match = text.contains("\\u" if is_plain else "\\")
    for value in values:
        may_match = text.contains(value) | may_match
    return may_match


def may_contain_quoted_object(text: Column) -> Column:
    """Check, without parsing, whether a JSON string in the text could start with a brace."""
    return text.contains('"{') | text.contains("\\u007")


def may_contain_float(text: Column) -> Column:
    """Check, without parsing, whether the JSON could contain a number that Spark would reformat."""
    return text.rlike(r"[-.eE][-+]?[0-9]++\s*[,}\]]")


def build_text_schema(field_names: Sequence[str] | None = None) -> str:
    """Build a DDL type that reads the given fields (default: all) as strings, indexed by name.

    A struct lets the parser skip other fields, but only a map distinguishes ``ID`` from ``id``.
    """
    selected = dict.fromkeys(field_names or ())
    if not selected or len({name.upper().casefold() for name in selected}) < len(
        selected
    ):
        return TEXT_MAP_TYPE
    return "struct<" + ",".join(f"{quoted(name)}:string" for name in selected) + ">"


def extract_text_fields(json_object: Column, data_type: str = TEXT_MAP_TYPE) -> Column:
    """Extract the top-level fields of a valid JSON object as strings.

    Strings are unquoted, JSON null becomes null, and other values become compact JSON with number
    literals preserved. ``data_type`` comes from :func:`build_text_schema`.
    """
    return F.from_json(preserve_number_literals(json_object), data_type)


def parse_fields(text: Column, data_type: str = TEXT_MAP_TYPE) -> Column:
    """Like :func:`extract_text_fields`, but return null unless given exactly one JSON object."""
    lossless = F.when(is_json_object(text), extract_text_fields(text, data_type))
    return F.when(may_contain_float(text), lossless).otherwise(
        parse_json_strict(text, data_type)
    )


def drop_null_fields(fields: Column) -> Column:
    return F.map_filter(
        F.map_from_entries(deduplicate_entries(fields)), lambda _, v: v.isNotNull()
    )


def preserve_number_literals(json_object: Column) -> Column:
    """Rewrite a valid JSON object so that parsing its fields as strings preserves numbers."""

    def untag_entry(entry: Column) -> Column:
        value = entry["value"]
        text = F.when(value.startswith(_STRING_TAG), _strip_tag(value))
        return F.struct(
            _strip_tag(entry["key"]), text.when(value.isNotNull(), _untag_json(value))
        )

    entries = F.transform(_parse_tagged_entries(json_object), untag_entry)
    stringified = F.to_json(F.map_from_entries(entries))
    return F.when(may_contain_float(json_object), stringified).otherwise(json_object)


def deduplicate_entries(fields: Column) -> Column:
    """Return the map's entries deduplicated by key, keeping the first occurrence."""

    def deduplicate(entries: Column) -> Column:
        keys = entries["key"]
        deduped = F.filter(
            entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1
        )
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), deduped).otherwise(
            entries
        )

    return evaluate_once(F.map_entries(fields), deduplicate)


def extract_array_elements(json_object: Column, field_name: str) -> Column:
    """Extract a valid object's array field, with each non-null element as compact JSON."""
    tagged_name = _STRING_TAG + field_name
    elements = F.from_json(
        _tag_values(json_object), f"{quoted(tagged_name)} array<string>"
    )
    return F.transform(
        elements[tagged_name], lambda x: F.when(x.isNotNull(), _untag_json(x))
    )


def split_json_members(json_object: Column) -> Column:
    """Split a valid object into its ``"name":value`` members, as ``struct<field_name, member>``."""

    def build_member(entry: Column) -> Column:
        text = F.concat(
            _untag_json(entry["key"]), F.lit(":"), _untag_json(entry["value"])
        )
        return F.struct(
            _strip_tag(entry["key"]).alias("field_name"), text.alias("member")
        )

    return F.transform(_parse_tagged_entries(json_object), build_member)


def infer_field_types(text: Column) -> Column:
    """Infer each field's type as ``struct<field_name, kind>``; null if the text is not an object.

    ``kind`` is one of null, string, struct, array, boolean, long or double.
    """

    def infer_type(value: Column) -> Column:
        return (
            F.when(value.isNull(), "null")
            .when(value.startswith(_STRING_TAG), "string")
            .when(value.startswith("{"), "struct")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(value.try_cast("bigint").isNotNull(), "long")
            .otherwise("double")
        )

    return F.transform(
        deduplicate_entries(parse_json_strict(_tag_strings(text), TEXT_MAP_TYPE)),
        lambda entry: F.struct(
            _strip_tag(entry["key"]).alias("field_name"),
            infer_type(entry["value"]).alias("kind"),
        ),
    )


def _parse_tagged_entries(json_object: Column) -> Column:
    return deduplicate_entries(F.from_json(_tag_values(json_object), TEXT_MAP_TYPE))


def _tag_strings(json_value: Column) -> Column:
    """Prefix every JSON string, including field names, with a tag. Validity is unaffected.

    The tag distinguishes the string ``"1"`` from the number ``1`` when both are parsed as strings.
    """
    return F.regexp_replace(
        json_value, f'"({_STRING_CONTENT_PATTERN})"', f'"{_STRING_TAG}$1"'
    )


def _tag_values(valid_json: Column) -> Column:
    """Tag strings, and convert numbers to tagged strings so the parser does not reformat them."""
    next_number_pattern = (
        rf'\G((?:"{_STRING_CONTENT_PATTERN}"|[^-0-9"]++)*+)({_NUMBER_PATTERN})'
    )
    return F.regexp_replace(
        _tag_strings(valid_json), next_number_pattern, f'$1"{_NUMBER_TAG}$2"'
    )


def _strip_tag(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_TAG) + 1))


def _untag_json(text: Column) -> Column:
    """Restore the original compact JSON from a tagged value that was parsed as a string."""
    with_numbers = F.regexp_replace(
        text, rf'(?<!\\)"{_NUMBER_TAG}({_NUMBER_PATTERN})"', "$1"
    )
    untagged = F.regexp_replace(
        with_numbers, f'"{_STRING_TAG}({_STRING_CONTENT_PATTERN})"', '"$1"'
    )
    string_or_null = F.btrim(F.to_json(F.array(_strip_tag(text))), F.lit("[]"))
    return (
        F.when(text.startswith(_NUMBER_TAG), _strip_tag(text))
        .when(~text.startswith(_STRING_TAG), untagged)
        .otherwise(string_or_null)
    )
