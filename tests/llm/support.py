"""Small test corpora and helpers. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "doc_order",
    "text_hash",
    "node",
    "count",
    "kept",
    "words",
    "digest",
    "score",
)


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_word(text: str, index: int, word: str) -> str:
    words = text.split(" ")
    words[index] = word
    return " ".join(words)


# Null and duplicate IDs, a duplicate row, and null, empty, blank, wordless and very long texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t\n"),
    (903, "?! -- \x00"),
    (None, generate_text(904, 30)),
    (None, None),
    (905, generate_text(905, 30)),
    (905, generate_text(905, 30)),
    (905, generate_text(906, 30)),
    (907, generate_text(907, 150_000)),
    (908, "x" * 20_000),
    (909, "Ünïcödé 漢字かな 😀 e\u0301 İstanbul ΟΔΟΣ\u00a0end\r\n"),
]


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame with extra columns to expose name collisions with operator internals."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return (
        spark.createDataFrame(arrow_table, schema)
        .withColumns(extra_columns)
        .coalesce(2)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows with optional lang and source."""
    return table(spark, DOCUMENT_SCHEMA, rows)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows deterministically for comparison, preserving duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def label_connected_components(n_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels
