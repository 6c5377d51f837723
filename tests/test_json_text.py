"""Test strict JSON parsing against Python's parser. The corrupted inputs are synthetic."""

import json
import random

from pyspark.sql import functions as F

from landfall.functions import json_text
from landfall.operators.envelopes import ALL_FIELDS, change_rows, extract_json_rows
from landfall.operators.rejects import find_rejects
from tests.support import make_envelope, frame, messages, count_rows_by_value

ROW = {"id": "7", 'a"\\': [1, -2.5, True, None, "{}"], "é📦": {"b": "x\ny"}, "": ""}
JSON_FRAGMENTS = [
    '"',
    "\\",
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    "'",
    " ",
    "\n",
    "0",
    "null",
    "}}",
    '"k":1',
]


def is_object_in_python(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_object_detection_matches_python_on_corrupted_json(spark):
    rng = random.Random(0)
    valid_json = json.dumps(ROW, ensure_ascii=False)
    samples = {valid_json[:end] for end in range(len(valid_json) + 1)}
    for _ in range(3000):
        pos = rng.choice([len(valid_json), rng.randrange(len(valid_json))])
        fragments = "".join(rng.choices(JSON_FRAGMENTS, k=rng.randrange(4)))
        samples.add(valid_json[:pos] + fragments + valid_json[pos + rng.randrange(3) :])

    text_col = F.col("text")
    result_df = frame(spark, "text string", *zip(samples)).select(
        text_col,
        json_text.is_json_object(text_col),
        json_text.infer_field_types(text_col).isNotNull(),
    )
    assert set(count_rows_by_value(result_df)) == {
        (text, *[is_object_in_python(text)] * 2) for text in samples
    }


def test_extracted_rows_preserve_content_and_position(spark):
    long_row = {**ROW, "descr": '\\"é' * 500_000}
    elements = [None, ROW, json.dumps(ROW), 5, long_row, [ROW], {}]
    messages_df = messages(
        spark,
        make_envelope("t", "INSERT", *elements),
        make_envelope("t", "INSERT", {"id": 1}),
    )

    rows = extract_json_rows(messages_df).sort("msg_offset", "row_pos").collect()
    actual = [(row.row_pos, json.loads(row.row_json)) for row in rows]
    assert actual == [(1, ROW), (4, long_row), (6, {}), (0, {"id": 1})]
    keys = set(count_rows_by_value(change_rows(messages_df), "row_pos", "id"))
    assert keys == {(1, "7"), (4, "7"), (6, None), (0, "1")}


def test_prefilter_keeps_names_with_json_escapes(spark):
    value = '{"database":"shop","table":"zone\\/r\\u0061tes","type":"\\u0049NSERT","data":[{}]}'

    assert (
        change_rows(
            messages(spark, value), [("shop", "zone/rates")], ["INSERT"]
        ).count()
        == 1
    )


def test_numbers_preserve_precision(spark):
    literals = [
        "12345678901234567.89",
        "12500000.50",
        "1e400",
        "-1E-7",
        '[0.10,{"a":"\\"#1"},"#2"]',
    ]
    row_json = (
        "{"
        + "".join(f'"{i}":{literal},' for i, literal in enumerate(literals))
        + '"#3":"1.5,","x":null}'
    )
    messages_df = messages(
        spark,
        f'{{"data":[{row_json}]}}',
        f'{{"data": [ {row_json.replace(":", " : ")} ]}}',
    )

    fields_col = json_text.extract_text_fields(F.col("row_json"))
    rows = extract_json_rows(messages_df).select("row_json", fields_col).collect()
    expected_fields = {str(i): literal for i, literal in enumerate(literals)} | {
        "#3": "1.5,",
        "x": None,
    }
    assert rows == [(row_json, expected_fields)] * 2
    assert [
        row.fields for row in change_rows(messages_df, fields=ALL_FIELDS).collect()
    ] == [expected_fields] * 2


def test_spoofed_parser_wrapper_is_rejected_as_malformed(spark):
    valid_json = json.dumps(make_envelope("orders", "INSERT", {"id": "1"}))
    payloads = [
        '{}},"frame":{"value":' + valid_json,
        valid_json + ',"landfall: end of text":null}} junk',
    ]

    assert count_rows_by_value(find_rejects(messages(spark, *payloads)), "reason") == {
        ("malformed",): 2
    }
