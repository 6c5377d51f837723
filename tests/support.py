"""Test helpers for building small input datasets and comparing results."""

import io
import itertools
import json
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall import runtime
from landfall.operators import screening
from landfall.plans.equivalent_sql import get_job_sql, prepend_shared_views
from landfall.sources.messages import MESSAGE_SCHEMA

START_TIME = datetime(2024, 3, 9)

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_MONEY = pa.decimal128(12, 2)
_TIMESTAMP_FIELDS = {"createtime": _TIME, "updatetime": _TIME}
_ORDER_FIELDS = {
    "id": _LONG,
    "member_id": _LONG,
    "goods_id": _LONG,
    "quantity": _INT,
    "amount": _MONEY,
    "order_state": _TEXT,
    "remark": _TEXT,
    **_TIMESTAMP_FIELDS,
}
_GOODS_FIELDS = {
    "id": _LONG,
    "name": _TEXT,
    "category": _TEXT,
    "price": _MONEY,
    "stock": _INT,
    "descr": _TEXT,
    **_TIMESTAMP_FIELDS,
}
_MEMBER_FIELDS = {
    "id": _LONG,
    "name": _TEXT,
    "age": _INT,
    "city": _TEXT,
    "tier": _TEXT,
    "parent_id": _LONG,
    **_TIMESTAMP_FIELDS,
}
SCHEMAS = {
    "change_messages": {
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "topic": _TEXT,
        "msg_partition": _INT,
        "msg_offset": _LONG,
        "msg_time": _TIME,
        "time_type": _INT,
    },
    "staged_lines": {
        "dir_name": _TEXT,
        "file_name": _TEXT,
        "batch_no": _LONG,
        "line_no": _LONG,
        "line_text": _TEXT,
    },
    "ods_orders": dict.fromkeys(_ORDER_FIELDS, _TEXT),
    "ods_goods": dict.fromkeys(_GOODS_FIELDS, _TEXT),
    "ods_members": dict.fromkeys(_MEMBER_FIELDS, _TEXT),
    "order_export": {**_ORDER_FIELDS, "exported_at": _TIME},
    "goods_export": {**_GOODS_FIELDS, "exported_at": _TIME},
    "member_export": {**_MEMBER_FIELDS, "exported_at": _TIME},
    "offset_ledger": {
        "entry_id": _LONG,
        "job_name": _TEXT,
        "start_offset": _TEXT,
        "end_offset": _TEXT,
        "status": _INT,
        "logged_at": _TIME,
    },
    "source_columns": {
        "db_name": _TEXT,
        "tbl_name": _TEXT,
        "col_name": _TEXT,
        "col_no": _INT,
        "col_type": _TEXT,
        "max_length": _INT,
        "is_required": pa.bool_(),
    },
    "ods_stock": dict.fromkeys(
        ["site", "goods_id", "on_hand", "reserved", *_TIMESTAMP_FIELDS], _TEXT
    ),
    "depot_landed": {"stage_key": _TEXT, "batch_no": _LONG, "row_json": _TEXT},
}
SCHEMAS["depot_messages"] = SCHEMAS["change_messages"]


def table(name: str, rows) -> pa.Table:
    """Build an Arrow table with the named schema from dicts; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def write_data_folder(path: Path, **tables) -> str:
    """Write one Parquet file per input table to a directory; omitted tables are empty."""
    path.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), path / f"{name}.parquet")
    return str(path)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_envelope(
    tbl_name: str, change_type: str, *rows, second: int = 0, **overrides
) -> dict:
    """Build a CDC envelope for the shop database, committed ``second`` seconds after START_TIME."""
    commit_millis = to_epoch_millis(START_TIME) + 1000 * second
    defaults = {
        "database": "shop",
        "table": tbl_name,
        "type": change_type,
        "data": list(rows),
    }
    return {**defaults, "es": commit_millis, "ts": commit_millis, **overrides}


def record(offset: int, value, **overrides) -> dict:
    """Build a Kafka record from a CDC envelope, string or bytes."""
    if isinstance(value, dict):
        value = json.dumps(value)
    return {
        "msg_value": value.encode() if isinstance(value, str) else value,
        "topic": "feed",
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_time": START_TIME + timedelta(seconds=offset % 86_400),
        "time_type": 0,
        **overrides,
    }


def records(*values, first: int = 0) -> list[dict]:
    return [record(offset, value) for offset, value in enumerate(values, first)]


def messages(spark, *values) -> DataFrame:
    return spark.createDataFrame(
        table("change_messages", records(*values)), MESSAGE_SCHEMA
    )


def frame(spark, schema: str, *rows: tuple) -> DataFrame:
    """Build a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema), schema)


def write_file(path: Path, *lines: dict | str) -> None:
    """Write lines to a text file, serializing dicts as JSON."""
    path.parent.mkdir(parents=True, exist_ok=True)
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    path.write_text("".join(text + "\n" for text in texts))


def staged(path: str, *lines: dict | str) -> list[dict]:
    """Build ``staged_lines`` rows for the file at ``folder/name``, serializing dicts as JSON."""
    dir_name, file_name = path.split("/")
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    metadata = {"dir_name": dir_name, "file_name": file_name, "batch_no": 1}
    return [
        {**metadata, "line_no": i, "line_text": text} for i, text in enumerate(texts, 1)
    ]


def write_stream_input(input_dir: Path, rows) -> Path:
    """Write records to a new Parquet file in a streaming source directory."""
    input_dir.mkdir(exist_ok=True)
    file_path = input_dir / f"{len(list(input_dir.iterdir())):03}.parquet"
    pq.write_table(table("change_messages", rows), file_path)
    return file_path


def count_rows_by_value(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row tuple, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def settings(spark, overrides: dict):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is populated on exit with each stage's shuffle write record count."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    counts += [store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages]


@contextmanager
def large_input_paths(spark):
    """Force large-input code paths.

    Small inputs would otherwise be broadcast or coalesced into a single partition.
    """
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with (
        settings(spark, shuffle_conf),
        mock.patch.object(runtime, "MAX_BROADCAST_BYTES", -1),
        mock.patch.multiple(screening, _MIN_TABLE_BYTES=0, _MIN_SIZE_RATIO=0),
    ):
        yield


def fail_once(target_class: type, method_name: str, when: str):
    """Patch a method to raise on its first call, ``before`` or ``after`` the original runs."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count()

    def fail_first_call(*args, **kwargs):
        if next(call_counter) > 0:
            return original(*args, **kwargs)
        if when == "after":
            original(*args, **kwargs)
        raise RuntimeError("planned failure")

    return mock.patch.object(target_class, method_name, fail_first_call)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def query_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run DuckDB SQL against the tables in ``data_dir`` and the shared views."""
    columns = run_sql(prepend_shared_views(statement), data_dir).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_matches_sql(result_df: DataFrame, job, data_dir: str) -> None:
    """Assert that column names, types and rows match the job's SQL, comparing JSON by value."""
    actual = result_df.toArrow()
    expected = run_sql(get_job_sql(job), data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not extra and not missing, f"surplus: {extra[:3]}\nlacking: {missing[:3]}"


def _normalize_rows(rows: pa.Table) -> Counter:
    def normalize(name, value):
        is_json = name.endswith("_json") and value is not None
        return json.dumps(json.loads(value), sort_keys=True) if is_json else value

    return Counter(
        tuple(normalize(*cell) for cell in row.items()) for row in rows.to_pylist()
    )
