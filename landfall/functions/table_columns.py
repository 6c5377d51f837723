"""Map source record fields to the string columns of warehouse tables.

Field names are case-sensitive, but Spark column names are not. A name collision, such as ``ID``
with ``id``, is resolved by appending an underscore to the column name. The original field name is
stored in the column metadata.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landfall.functions.json_text import preserve_number_literals

# Cap schema growth so that a source with dynamic field names cannot make its table unwritable.
# Fields beyond the limit are stored only in the column holding the affected row's full JSON.
MAX_COLUMNS = 1000
ROW_JSON_COLUMN = "_row_json"

_SOURCE_FIELD = "source_field"


def source_field(column: StructField) -> str:
    """Return the source field name for a column."""
    return column.metadata.get(_SOURCE_FIELD, column.name)


def get_source_fields(columns: Iterable[StructField]) -> list[str]:
    """Return the source field name for each column."""
    return [source_field(column) for column in columns]


def evolve_schema(
    columns: Iterable[StructField],
    field_names: Iterable[str],
    reserved: Iterable[str] = (),
) -> StructType:
    """Add a string column per new field, up to ``MAX_COLUMNS``, avoiding ``reserved`` names."""
    evolved = list(columns)
    known_fields = set(get_source_fields(evolved))
    used_names = {
        name.upper().casefold() for name in [*(col.name for col in evolved), *reserved]
    }
    used_names.add(ROW_JSON_COLUMN)
    for field in field_names:
        if field in known_fields or len(evolved) >= MAX_COLUMNS:
            continue
        name = field or "_"
        while name.upper().casefold() in used_names:
            name += "_"
        known_fields.add(field)
        used_names.add(name.upper().casefold())
        metadata = {} if name == field else {_SOURCE_FIELD: field}
        evolved.append(StructField(name, StringType(), metadata=metadata))
    return StructType(evolved)


def project_fields(columns: Iterable[StructField]) -> list[Column]:
    """Project a row's parsed ``fields`` onto columns by name; missing fields become null."""
    return [
        F.col("fields")[source_field(column)].alias(
            column.name, metadata=column.metadata
        )
        for column in columns
    ]


def expand_json_columns(
    df: DataFrame, schema: StructType, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Expand the valid objects in ``row_json`` into columns, passing ``keep_cols`` through."""
    lossless_json = preserve_number_literals(F.col("row_json"))
    values = [F.json_tuple(lossless_json, *get_source_fields(schema))] if schema else []
    output_schema = StructType([*schema, *(df.schema[name] for name in keep_cols)])
    return df.select(*values, *keep_cols).toDF(*output_schema.names).to(output_schema)


def find_column_name(columns: Iterable[StructField], field_name: str) -> str | None:
    """Return the name of the column mapped to a source field, or None if there is none."""
    return next(
        (column.name for column in columns if source_field(column) == field_name), None
    )
