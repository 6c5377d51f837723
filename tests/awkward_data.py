"""Generate a small data folder of edge cases that the table schemas allow.

All data is synthetic, including the corrupted text. Values are drawn from small pools,
so that ties, duplicates and key collisions are common.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa

from tests.support import (
    SCHEMAS,
    START_TIME,
    to_epoch_millis,
    record,
    write_data_folder,
)

IDS = (
    ["7"] * 8
    + [str(number) for number in range(1, 15)]
    + ["07", " 7", "", "é", "-0", None]
)
TIMES = [f"2024-03-{day} 02:30:00" for day in ("09", "10", "10", "11")] + [
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "1500-02-28 12:00:00",
    "2024-02-30 00:00:00",
    "2024-03-09 24:00:00",
    "2024-03-09 23:59:60",
    "2024-03-09T02:30:00",
    "2024-03-09 02:30:00\n",
    "2024-03-09",
    "",
    None,
]
NUMBERS = [
    "1",
    "2",
    "2",
    "12.50",
    "-3.5",
    "1.005",
    "12,50",
    " 2",
    "+2",
    "2\n",
    "1e3",
    "٣",
    "n/a",
]
NUMBERS += [
    "2147483648",
    "9223372036854775808",
    "12345678901.00",
    "007",
    ".5",
    "5.",
    "",
    None,
]
WORDS = ["paid", "paid", "Paid", "paid ", "é", "é", "￿", "📦" * 5, 'say "hi"', "a\\b"]
WORDS += ['{"id":"1"}', "two\nlines", "tab\t", " ", "null", "true", "", None]
NATIVE_JSON_VALUES = [
    0,
    -5,
    2**63,
    0.75,
    2.0,
    True,
    False,
    None,
    {"b": "x", "a": [1]},
    ["x", {}],
    "3",
]
NATIVE_JSON_VALUES += [12345678.91, [1234567890123.45]]
INVALID_JSON_OBJECTS = [
    "",
    "  ",
    "17",
    "null",
    "[1,2]",
    '"{}"',
    "{",
    '{"id":"1"',
    '{"id":"1"} x',
    "{}{}",
]
INVALID_JSON_OBJECTS += [
    "{'id':'1'}",
    '{"id":"1"},"x":2',
    '{"id":"a\tb"}',
    '{id:"1"}',
    '{"id":01}',
]
INVALID_ROW_ELEMENTS = [None, 5, "text", "{}", '{"id":"1"}', [{"id": "1"}], True, {}]
COLUMNS = {
    "orders": [*SCHEMAS["ods_orders"], "channel", "ID", "a.b`c", "landed_batch"],
    "goods": list(SCHEMAS["ods_goods"]),
    "members": list(SCHEMAS["ods_members"]),
    "payments": ["id", "order_id", "amount", "createtime", "updatetime"],
    "promo-log": ["name", "bare", "also bare", "createtime", "partition_date"],
}
TABLES = (
    ["orders", "goods", "members"] * 6
    + ["payments"] * 3
    + ["promo-log", "Orders", "zone/x"]
)
TABLES += ["points_00", "points_0", "a_1_2", "_3", "订单", "none", "", None]
CHANGE_TYPES = (
    ["INSERT", "UPDATE"] * 8 + ["DELETE"] * 3 + ["insert", "log-INSERT", "", None]
)
PARTITIONS = [("feed", 0), ("feed", 1), ("feed", 10), ("Feed.b", 0)]
RECORD_KEYS = [f"shop.goods:{row_id}".encode() for row_id in [*range(30), "", "a:b"]]
RECORD_KEYS += [None, b"", b"shop.orders", b"shop.orders:\xff"]
FIRST_OFFSET = 2**31 + 2**16 - 150


def _value(rng: random.Random, column: str):
    if column.lower().endswith("id"):
        return rng.choice(IDS)
    if column.endswith("time"):
        return rng.choice(TIMES)
    if column in ("quantity", "amount", "price", "stock", "age"):
        return rng.choice(NUMBERS)
    return rng.choice(NATIVE_JSON_VALUES if column.endswith("bare") else WORDS)


def _row(rng: random.Random, tbl_name, column_probability: float = 0.9) -> dict:
    columns = COLUMNS.get(tbl_name, ["id", "bare", "updatetime"])
    row = {
        name: _value(rng, name) for name in columns if rng.random() < column_probability
    }
    if rng.random() < 0.3:
        row.update(
            {name: "1" for name in ("order_state", "quantity", "amount") if name in row}
        )
    if rng.random() < 0.1:
        row.update({name: 12345678.91 for name in ("amount", "price") if name in row})
    if "id" in row and rng.random() < 0.3:
        row["id"] = rng.choice([7, str(rng.randrange(60))])
    return dict(rng.sample(list(row.items()), len(row)))


def _envelope(rng: random.Random) -> dict:
    tbl_name = rng.choice(TABLES)
    data = [
        _row(rng, tbl_name) if rng.random() < 0.9 else rng.choice(INVALID_ROW_ELEMENTS)
        for _ in range(rng.choice([1, 1, 2, 4]))
    ]
    old = [
        rng.choice([_row(rng, tbl_name, 0.4)] * 6 + INVALID_ROW_ELEMENTS[:5])
        for _ in data
    ]
    commit_ms = to_epoch_millis(START_TIME) + 1_800_000 * rng.randrange(150)
    fields = {
        "database": rng.choice(["shop"] * 30 + ["sh.op", "none", "", None]),
        "table": tbl_name,
        "type": rng.choice(CHANGE_TYPES),
        "data": rng.choice([data] * 30 + [None, [], {"id": "1"}, "", "[{}]", 3]),
        "old": rng.choice([old] * 8 + [old[:1], old * 2, None, {"id": "1"}]),
        "es": rng.choice(
            [commit_ms] * 30 + [None, -1, str(commit_ms), 1.5, 10**15, 10**20]
        ),
        "ts": rng.choice([commit_ms, commit_ms + 1, None, "soon"]),
        "isDdl": rng.choice([False] * 20 + ["true", 1, None]),
    }
    if rng.random() < 0.04:
        statement = rng.choice(["TRUNCATE", "ALTER", "QUERY"])
        fields.update(
            isDdl=True, type=statement, sql=rng.choice([f"{statement} x", "", None])
        )
    return {name: value for name, value in fields.items() if rng.random() < 0.98}


def _json(rng: random.Random, value, indent=None) -> str:
    text = json.dumps(value, ensure_ascii=rng.random() < 0.5, indent=indent)
    if rng.random() < 0.1:
        text = text.replace('"orders"', '"\\u006frders"').replace('"{', '"\\u007b')
    return rng.choice([text] * 8 + [f" {text}\t", f"{text}\r"])


def _generate_change_messages(rng: random.Random) -> list[dict]:
    rows = []
    next_offsets = dict.fromkeys(PARTITIONS, FIRST_OFFSET)
    for _ in range(900):
        draw = rng.random()
        if rows and draw < 0.05:
            rows.append(rng.choice(rows))
            continue
        if rows and draw < 0.12:
            value = rng.choice(rows)["msg_value"]
        elif draw < 0.18:
            value = rng.choice(
                [*INVALID_JSON_OBJECTS, None, b'{"table":"\xc3("}', "﻿{}", "{}"]
            )
        else:
            value = _json(rng, _envelope(rng), indent=rng.choice([None] * 9 + [1]))
        topic, partition = topic_partition = rng.choice(PARTITIONS)
        next_offsets[topic_partition] += rng.choice([1] * 30 + [2, 9])
        since_start = timedelta(
            days=rng.choice([0, 1, 2, 4]),
            minutes=30 * rng.randrange(48),
            microseconds=rng.choice([0, 0, 0, 1, 999_999]),
        )
        metadata = {
            "topic": topic,
            "msg_partition": partition,
            "msg_time": START_TIME + since_start,
        }
        key = RECORD_KEYS[next_offsets[topic_partition] % len(RECORD_KEYS)]
        rows.append(
            record(next_offsets[topic_partition], value, msg_key=key, **metadata)
        )
    rows.append(record(2**40, None, msg_partition=1))
    return rng.sample(rows, len(rows))


def _generate_composite_key_tables(rng: random.Random) -> dict[str, list[dict]]:
    """Generate tables with composite keys whose values collide when concatenated."""
    pk_declarations = [["site", "goods_id"]] * 3 + [
        ["site"],
        ["a.b`c"],
        [],
        None,
        [1],
        ["site", None],
        '["site"]',
    ]
    sites = ["a", "a|", "A", "", None]
    messages = []
    landed_rows = []
    for offset in range(300):
        message = _envelope(rng) | {
            "database": "depot",
            "pkNames": rng.choice(pk_declarations),
        }
        message["table"] = rng.choice(
            ["stock"] * 4 + ["bins", "b.ins", "none", "log", ""]
        )
        if message["table"] == "log":
            del message["pkNames"]
        for row in message["data"] if isinstance(message.get("data"), list) else []:
            if isinstance(row, dict) and row:
                row |= {
                    "site": rng.choice(sites),
                    "goods_id": rng.choice(["1", "|1", 1]),
                }
                key = f"depot-{message['table'] or 'none'}-{message.get('type') or 'none'}"
                non_null_fields = {
                    name: row[name] for name in sorted(row) if row[name] is not None
                }
                for _ in range(rng.choice([1] * 8 + [0, 2])):
                    text = rng.choice(
                        [_json(rng, non_null_fields)] * 200 + INVALID_JSON_OBJECTS
                    )
                    landed_rows.append(
                        {"stage_key": key, "batch_no": 0, "row_json": text}
                    )
        messages += [record(offset, _json(rng, message))] * rng.choice([1] * 9 + [2])
    stock = [
        {"site": site, "goods_id": goods_id}
        for site in sites
        for goods_id in ("1", "2", "2")
    ]
    return {"depot_messages": messages, "depot_landed": landed_rows, "ods_stock": stock}


def _generate_staged_lines(rng: random.Random) -> list[dict]:
    folders = [
        (f"key=shop-{tbl_name}-{change_type}", tbl_name)
        for tbl_name in COLUMNS
        for change_type in ("INSERT", "UPDATE", "UPDATE", "DELETE")
    ]
    edge_case_dirs = [
        "key=",
        "key=-x-INSERT",
        "key=none-x-INSERT",
        "key=shop-x-",
        "key=a-b%2Fc-INSERT",
    ]
    edge_case_dirs += [
        "key=a-b c:*%-INSERT",
        "key=a.b-c-INSERT",
        "key=a-b.c-INSERT",
        "key=007",
    ]
    edge_case_dirs += [
        "KEY=shop-orders-UPDATE",
        "old_key=shop-orders-INSERT",
        "_temporary",
    ]
    folders += [(name, "payments") for name in edge_case_dirs]
    rows = []
    for file_no in range(120):
        dir_name, tbl_name = folders[file_no % len(folders)]
        suffix = rng.choice([".txt"] * 10 + [".txt.tmp", ".TXT"])
        file_name = f"{rng.choice(['part', '_p', '.p', 'é'])}-{file_no}{suffix}"
        batch_no = rng.choice([2, 3, 10])
        for line_no in range(1, rng.randrange(2, 14)):
            text = _json(rng, _row(rng, tbl_name), indent=rng.choice([None] * 40 + [1]))
            if rng.random() < 0.2:
                duplicate_lines = [row["line_text"] for row in rows[-1:]] * 9
                text = rng.choice([*INVALID_JSON_OBJECTS, "{}", *duplicate_lines])
            location = {
                "dir_name": dir_name,
                "file_name": file_name,
                "line_no": line_no,
            }
            rows.append({**location, "batch_no": batch_no, "line_text": text})
    temp_dir_row = {
        "dir_name": "_temporary",
        "file_name": "x",
        "line_no": 1,
        "line_text": "",
    }
    rows.append({**temp_dir_row, "batch_no": 5})
    return rng.sample(rows, len(rows))


def _generate_stored_rows(rng: random.Random, tbl_name: str) -> list[dict]:
    rows = [
        {column: _value(rng, column) for column in SCHEMAS[tbl_name]} for _ in range(70)
    ]
    for row in rows[:50]:
        row["id"] = str(rng.randrange(60))
        if "parent_id" in row:
            row["parent_id"] = str(rng.randrange(60))
    return rows + rows[-8:]


def _generate_export_rows(rng: random.Random, tbl_name: str) -> list[dict]:
    def generate_value(data_type):
        if pa.types.is_timestamp(data_type):
            return START_TIME + timedelta(
                hours=26.5, microseconds=rng.choice([0, 0, 250_000])
            )
        if pa.types.is_decimal(data_type):
            return Decimal(rng.choice(["12.50", "0.00", "-0.05"]))
        return (
            rng.randrange(-1, 9)
            if pa.types.is_integer(data_type)
            else rng.choice(WORDS)
        )

    return [
        {
            **{
                column: generate_value(dtype)
                for column, dtype in SCHEMAS[tbl_name].items()
                if rng.random() < 0.9
            },
            "id": row_id,
            "exported_at": START_TIME + timedelta(hours=rng.choice([60, 70])),
        }
        for row_id in [*rng.sample(range(60), 30), 100, 101]
    ]


def _to_stored_row(export_row: dict) -> dict:
    return {
        name: None if value is None else str(value)[:19]
        for name, value in export_row.items()
    }


def _generate_offset_ledger(rng: random.Random) -> list[dict]:
    def generate_offsets() -> str | None:
        topics = {}
        for topic, partition in rng.sample(
            [*PARTITIONS[1:], ("gone", 3)], rng.randrange(5)
        ):
            topics.setdefault(topic, {})[partition] = FIRST_OFFSET + 40 * rng.randrange(
                8
            )
        invalid_offsets = ['{"feed":{"0":"5"}}', '{"feed":{"x":5,"0":5}}']
        invalid_offsets += ['{"feed":{"0":1.5}}', '{"feed":5}']
        invalid_offsets += [
            '{"feed":{"0":5}} x',
            '{"feed":{"0":null}}',
            '{"feed":{"0":5},"a":null}',
            "[]",
        ]
        return rng.choice(
            [json.dumps(topics)] * 30 + ["earliest", None, *invalid_offsets]
        )

    return [
        {
            "entry_id": entry_id,
            "job_name": rng.choice(["a", "a", "a", "A", "b", f"once {entry_id}"]),
            "start_offset": generate_offsets(),
            "end_offset": generate_offsets(),
            "status": rng.choice([1, 1, 1, 0, 9]),
            "logged_at": START_TIME,
        }
        for entry_id in rng.sample(range(1000), 150)
    ]


def _generate_source_columns(rng: random.Random) -> list[dict]:
    types = {"id": "bigint", "quantity": "int", "stock": "bigint", "amount": "decimal"}
    types |= {
        "price": "money",
        "createtime": "datetime",
        "bare": "int",
        "also bare": "decimal",
    }
    return [
        {
            "db_name": "shop",
            "tbl_name": tbl_name,
            "col_name": name,
            "col_no": col_no,
            "col_type": types.get(name, "varchar"),
            "max_length": rng.choice([None, None, 4, 5]),
            "is_required": rng.random() < 0.5,
        }
        for tbl_name in ("orders", "goods", "promo-log", "unused", "none")
        for col_no, name in enumerate(
            [*COLUMNS.get(tbl_name, ["id"])[:8], "never sent"], 1
        )
    ]


def write_edge_case_folder(path: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    tables = {
        "change_messages": _generate_change_messages(rng),
        "staged_lines": _generate_staged_lines(rng),
        "offset_ledger": _generate_offset_ledger(rng),
        "source_columns": _generate_source_columns(rng),
    }
    ods_to_export = {
        "ods_orders": "order_export",
        "ods_goods": "goods_export",
        "ods_members": "member_export",
    }
    for ods_table, export_table in ods_to_export.items():
        tables[export_table] = _generate_export_rows(rng, export_table)
        matching_rows = [_to_stored_row(row) for row in tables[export_table][-2:]]
        tables[ods_table] = (
            _generate_stored_rows(rng, ods_table) + matching_rows + matching_rows[:1]
        )
    return write_data_folder(path, **tables, **_generate_composite_key_tables(rng))
