"""Parse the DDL statements in the feed and apply them to declared columns and stored rows.

Covers creating, dropping and truncating tables, and ``ALTER TABLE`` clauses that add, drop, rename,
move or redefine columns. Key and index clauses and table options are ignored, since they affect
neither columns nor rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import evaluate_once, prepend_key_hash
from landfall.functions.json_text import TEXT_MAP_TYPE, deduplicate_entries
from landfall.functions.routing import DELETE, TRUNCATE, UPDATE
from landfall.functions.times import from_millis
from landfall.operators.envelopes import (
    MESSAGE_ID_COLUMNS,
    COMMIT_ORDER,
    ROW_KEY,
    TABLE,
    decode,
    with_digest,
)
from landfall.operators.merge import first_per_key
from landfall.operators.schemas import group_declared_columns
from landfall.runtime import broadcast_if_small

# Regex fragments for MySQL syntax.
_IDENTIFIER = r"(?:`(?:[^`]|``)++`|[\p{L}\p{N}_$]++)"
_STRING_LITERAL = r"""'(?:[^'\\]|\\.|'')*+'|"(?:[^"\\]|\\.|"")*+\""""
_COMMENT = r"/\*.*?\*/|(?:--\s|#)[^\n]*+"
_PARENTHESES = rf"\((?:{_STRING_LITERAL}|\((?:{_STRING_LITERAL}|[^()])*+\)|[^()])*+\)"
_NON_COLUMN_KEYWORDS = (
    "INDEX|KEY|UNIQUE|PRIMARY|FOREIGN|FULLTEXT|SPATIAL|CONSTRAINT|CHECK|PARTITION|TO|AS"
)
_TABLE_NAME = rf"{_IDENTIFIER}(?:\s*\.\s*{_IDENTIFIER})?"
_ALTER_TABLE = rf"(?is)\A\s*ALTER\s+TABLE\b\s*{_TABLE_NAME}(.*?)[;\s]*\z"
_CREATE_TABLE = rf"(?is)\A\s*CREATE\s+TABLE\b\s*(IF\s+NOT\s+EXISTS\b)?\s*{_TABLE_NAME}\s*({_PARENTHESES})"
_DROP_TABLE = r"(?is)\A\s*DROP\s+TABLE\b"
_ADD_COLUMN_LIST = rf"(?is)\A\s*ADD\s*(?:COLUMN\s*)?({_PARENTHESES})"
_TABLE_OPTIONS = "COMMENT|ENGINE|AUTO_INCREMENT|ROW_FORMAT|ALGORITHM|LOCK|DEFAULT|CHARSET|CHARACTER|COLLATE"
_IGNORED_CLAUSE = rf"(?is)\A\s*(?:(?:ADD|DROP|RENAME)\s+(?!TO\b|AS\b)(?:{_NON_COLUMN_KEYWORDS})|{_TABLE_OPTIONS})\b"
_CLAUSE = rf"(?s)(?:{_STRING_LITERAL}|{_IDENTIFIER}|{_PARENTHESES}|[^,])++"
_COLUMN_CLAUSE = (
    r"(?is)\A\s*(ADD|DROP|MODIFY|CHANGE|RENAME)\b\s*+(?:COLUMN\b\s*)?+"
    r"(?:IF\s+(?:NOT\s+)?EXISTS\s+)?+"
    rf"(?!(?:{_NON_COLUMN_KEYWORDS})\b)({_IDENTIFIER})\s*(.*)"
)
_NEW_NAME = rf"(?is)\A(?:TO\s+)?({_IDENTIFIER})\s*(.*)"
_OUTSIDE_STRINGS = rf"""(?is)\A(?:{_STRING_LITERAL}|[^'"])*?"""
_DEFAULT_VALUE = rf"{_OUTSIDE_STRINGS}\bDEFAULT\s+({_STRING_LITERAL}|-?[0-9.]+)"
_MAX_LENGTH = r"(?i)\A(?:var)?char\s*\(\s*([0-9]+)"
_NOT_NULL = rf"{_OUTSIDE_STRINGS}\bNOT\s+NULL\b"
_COLUMN_POSITION = rf"(?is)\s(?:AFTER\b\s*({_IDENTIFIER})|(FIRST))\s*\z"

# Statements are interleaved with row changes in commit order. Table steps apply to a whole table.
_STATEMENT_ORDER = COMMIT_ORDER[:-1]
_TABLE_STEPS = ("create", "drop")


def list_statements(messages: DataFrame) -> DataFrame:
    """Deduplicate DDL messages, keeping the first record of each and adding ``record_count``."""
    return find_statements(messages).drop("commit_ms", "sent_ms", "msg_time")


def find_statements(messages: DataFrame) -> DataFrame:
    """Like :func:`list_statements`, but include all columns needed to sort by commit order."""
    may_be_ddl = F.col("msg_value").cast("string").contains("true")
    records = with_digest(decode(messages.filter(may_be_ddl)).filter("is_ddl")).select(
        "digest",
        *_STATEMENT_ORDER,
        *TABLE,
        "change_type",
        "sql_text",
        from_millis(F.col("commit_ms")).alias("committed_at"),
    )
    record_count = F.count("*").alias("record_count")
    deduplicated = first_per_key(
        records.distinct(), ["digest"], ["msg_time", *MESSAGE_ID_COLUMNS], record_count
    )
    return deduplicated.drop("digest")


def split_statements(statements: DataFrame) -> DataFrame:
    """Split each statement into one row per step, with its parsed ``edit`` or ``problem``, if any.

    An edit maps the column ``old_name`` to ``new_name``; the former is null for an added column
    and the latter for a dropped one. ``col_type`` is null if the definition is unchanged.
    ``CREATE TABLE`` expands to a ``create`` step followed by an ``ADD`` for each column. A
    statement without a commit time cannot be ordered against row changes and is flagged
    ``undated``. Unsupported syntax is flagged ``not_understood``.
    """
    sql, clause = F.col("sql"), F.col("clause")
    action, name, rest, definition = map(F.col, ["verb", "name", "rest", "definition"])

    def split_clauses(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(_CLAUSE), 0)

    def to_add_clauses(column_list: Column) -> Column:
        body = F.substr(column_list, F.lit(2), F.length(column_list) - 2)
        return F.transform(split_clauses(body), lambda c: F.concat(F.lit("ADD "), c))

    alter_clauses = F.transform(
        split_clauses(_part(sql, _ALTER_TABLE)),
        lambda c: F.coalesce(to_add_clauses(_part(c, _ADD_COLUMN_LIST)), F.array(c)),
    )
    create_clauses = F.concat(
        F.lit(["create"]), to_add_clauses(_part(sql, _CREATE_TABLE, 2))
    )
    clauses = F.coalesce(
        F.flatten(alter_clauses),
        create_clauses,
        F.when(sql.rlike(_DROP_TABLE), F.lit(["drop"])),
    )

    is_rename = action.isin("CHANGE", "RENAME")
    new_name = F.when(is_rename, _unquote(_part(rest, _NEW_NAME))).when(
        action != "DROP", name
    )
    col_type = F.lower(_part(definition, r"\A([A-Za-z]+)"))
    step = F.when(action.isNotNull(), "column").when(
        ~sql.rlike(_ALTER_TABLE) & clause.isin(*_TABLE_STEPS), clause
    )
    edit = F.struct(
        F.struct(*_STATEMENT_ORDER).alias("order"),
        "clause_no",
        step.alias("step"),
        _part(sql, _CREATE_TABLE).isNotNull().alias("unless_exists"),
        _part(definition, _COLUMN_POSITION, 2).isNotNull().alias("goes_first"),
        _unquote(_part(definition, _COLUMN_POSITION)).alias("goes_after"),
        F.when(action != "ADD", name).alias("old_name"),
        new_name.alias("new_name"),
        F.when(col_type == "integer", "int").otherwise(col_type).alias("col_type"),
        _part(definition, _MAX_LENGTH).try_cast("int").alias("max_length"),
        definition.rlike(_NOT_NULL).alias("is_required"),
        _unquote(_part(definition, _DEFAULT_VALUE)).alias("default"),
    )
    is_supported = (
        step.isNotNull()
        | clause.rlike(_IGNORED_CLAUSE)
        | (F.col("change_type") == TRUNCATE)
    )
    problem = F.when(F.isnull("commit_ms"), "undated").when(
        ~is_supported.eqNullSafe(True), "not_understood"
    )
    without_comments = F.regexp_replace(
        "sql_text", rf"(?s)({_STRING_LITERAL}|`[^`]*+`)|{_COMMENT}", "$1"
    )
    return (
        statements.withColumn("sql", without_comments)
        .select("*", F.posexplode_outer(clauses).alias("clause_no", "clause"))
        .withColumns(
            {
                "verb": F.upper(_part(clause, _COLUMN_CLAUSE, 1)),
                "name": _unquote(_part(clause, _COLUMN_CLAUSE, 2)),
                "rest": _part(clause, _COLUMN_CLAUSE, 3),
            }
        )
        .withColumn(
            "definition", F.when(is_rename, _part(rest, _NEW_NAME, 2)).otherwise(rest)
        )
        .select(
            *TABLE,
            *MESSAGE_ID_COLUMNS,
            "sql_text",
            problem.alias("problem"),
            F.when(problem.isNull() & step.isNotNull(), edit).alias("edit"),
        )
    )


def group_edits_by_table(steps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Collect each table's ``edits`` in commit order, joined with its ``declared`` columns.

    ``CREATE TABLE IF NOT EXISTS`` is skipped if the table already exists at that point.
    """

    def should_apply(edit: Column) -> Column:
        prior_table_edits = F.filter(
            "edits",
            lambda e: (e["order"] < edit["order"]) & e["step"].isin(*_TABLE_STEPS),
        )
        last_step = F.try_element_at(prior_table_edits, F.lit(-1))["step"]
        return ~edit["unless_exists"] | F.coalesce(
            last_step == "drop", F.isnull("declared")
        )

    return (
        steps.groupBy(*TABLE)
        .agg(F.sort_array(F.collect_list("edit")).alias("edits"))
        .join(group_declared_columns(catalog), list(TABLE), "full")
        .withColumn("edits", F.coalesce(F.filter("edits", should_apply), F.array()))
    )


def _part(text: Column, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def _unquote(token: Column) -> Column:
    quote = F.left(token, F.lit(1))
    body = F.substr(token, F.lit(2), F.length(token) - 2)
    unescaped = F.replace(body, F.repeat(quote, 2), quote)
    return F.when(quote.isin("`", "'", '"'), unescaped).otherwise(token)


def apply_edits_to_catalog(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the result of :func:`group_edits_by_table` to the declared columns.

    The catalog may be out of date, so adding an existing column redefines it, and dropping a
    missing column is a no-op.
    """

    def build_column(edit: Column, current: Column) -> Column:
        is_redefined = edit["col_type"].isNotNull()
        return F.struct(
            F.lit(0).alias("col_no"),
            edit["new_name"].alias("col_name"),
            *(
                F.when(is_redefined, edit[name]).otherwise(current[name]).alias(name)
                for name in ("col_type", "max_length", "is_required")
            ),
        )

    def alter_columns(columns: Column, edit: Column) -> Column:
        has_old_name = F.array_contains(columns["col_name"], edit["old_name"])
        target = F.when(has_old_name, edit["old_name"]).otherwise(edit["new_name"])
        replaced = F.transform(
            columns,
            lambda c: F.when(c["col_name"] == target, build_column(edit, c)).otherwise(
                c
            ),
        )
        remaining = F.filter(columns, lambda c: c["col_name"] != edit["old_name"])
        return (
            F.when(edit["new_name"].isNull(), remaining)
            .when(F.array_contains(columns["col_name"], target), replaced)
            .when(
                edit["col_type"].isNotNull(),
                F.concat(columns, F.array(build_column(edit, edit))),
            )
            .otherwise(columns)
        )

    def move_column(columns: Column, edit: Column) -> Column:
        target = F.filter(columns, lambda c: c["col_name"] == edit["new_name"])
        others = F.filter(columns, lambda c: c["col_name"] != edit["new_name"])
        position = F.coalesce(
            F.array_position(others["col_name"], edit["goes_after"]), F.lit(0)
        ).cast("int")
        reordered = F.concat(
            F.slice(others, 1, position),
            target,
            F.slice(others, position + 1, F.size(others)),
        )
        return F.when(edit["goes_first"] | (position > 0), reordered).otherwise(columns)

    def apply_edit(columns: Column, edit: Column) -> Column:
        altered = evaluate_once(
            alter_columns(columns, edit), lambda cols: move_column(cols, edit)
        )
        return F.when(
            edit["step"].isin(*_TABLE_STEPS), F.slice(columns, 1, 0)
        ).otherwise(altered)

    final_columns = F.aggregate("edits", F.coalesce("declared", F.array()), apply_edit)
    return (
        edits.select(*TABLE, F.posexplode(final_columns).alias("place", "column"))
        .select(*TABLE, "place", "column.*")
        .withColumn("col_no", F.col("place") + 1)
        .select(*catalog.columns)
    )


def apply_edits_to_rows(changes: DataFrame, edits: DataFrame) -> DataFrame:
    """Migrate each change's ``fields`` by applying the edits committed after it.

    As in the source database, an added column is backfilled with its default, a dropped column is
    removed, and a renamed column keeps its values. Changes to a table that was later dropped or
    created are discarded. ``edits`` should be materialized.
    """

    def apply_edit(entries: Column, edit: Column) -> Column:
        old_name = edit["old_name"]
        new_name = edit["new_name"]

        def build_entry(value: Column) -> Column:
            return F.struct(new_name.alias("key"), value.alias("value"))

        renamed = F.transform(
            entries,
            lambda e: F.when(e["key"] == old_name, build_entry(e["value"])).otherwise(
                e
            ),
        )
        return (
            F.when(new_name.isNull(), F.filter(entries, lambda e: e["key"] != old_name))
            .when(F.array_contains(entries["key"], new_name), entries)
            .when(
                old_name.isNull(),
                F.concat(entries, F.array(build_entry(edit["default"]))),
            )
            .otherwise(renamed)
        )

    pending_edits = F.filter(
        "edits", lambda edit: edit["order"] > F.struct(*_STATEMENT_ORDER)
    )
    entries = F.aggregate("due", deduplicate_entries(F.col("fields")), apply_edit)
    return (
        changes.join(broadcast_if_small(edits).drop("declared"), list(TABLE), "left")
        .withColumn("due", F.coalesce(pending_edits, F.array()))
        .filter(~F.exists("due", lambda edit: edit["step"].isin(*_TABLE_STEPS)))
        .withColumn("fields", F.map_from_entries(entries))
        .drop("edits", "due")
    )


def merge_partial_changes(changes: DataFrame) -> DataFrame:
    """Merge changes into the current ``fields`` and ``committed_at`` of each non-deleted row.

    Each field takes its latest value since the row's last insert or delete, so fields omitted from
    an update are preserved. A change supersedes all earlier ones with the same type and field
    names, so those are dropped before the shuffle. However often a row changes, only one change is
    collected per change type and list of field names.
    """
    is_delete = F.col("change_type") == DELETE
    empty_map = F.create_map().cast(TEXT_MAP_TYPE)

    def apply_change(acc: Column, change: Column) -> Column:
        new = F.map_from_arrays(change["names"], change["values"])
        unchanged = F.map_filter(
            acc, lambda name, _: ~F.array_contains(change["names"], name)
        )
        return F.when(
            change["change_type"] == UPDATE, F.map_concat(unchanged, new)
        ).otherwise(new)

    version = F.struct(F.struct(*COMMIT_ORDER).alias("order"), "values")
    change = F.struct("last.order", "change_type", "names", "last.values")
    latest_change = F.try_element_at("changes", F.lit(-1))
    return (
        changes.withColumn(
            "fields", F.when(is_delete, empty_map).otherwise(F.col("fields"))
        )
        .withColumns({"names": F.map_keys("fields"), "values": F.map_values("fields")})
        .groupBy(*prepend_key_hash(*ROW_KEY, "change_type", "names"))
        .agg(F.max(version).alias("last"))
        .groupBy(*prepend_key_hash(*ROW_KEY))
        .agg(
            F.sort_array(F.collect_list(F.when(F.isnotnull("names"), change))).alias(
                "changes"
            )
        )
        .filter(latest_change["change_type"] != DELETE)
        .select(
            *TABLE,
            F.aggregate("changes", empty_map, apply_change).alias("fields"),
            from_millis(latest_change["order"]["commit_ms"]).alias("committed_at"),
        )
    )


def summarize_replay(
    old_catalog: DataFrame,
    new_catalog: DataFrame,
    replayed_rows: DataFrame,
    steps: DataFrame,
) -> DataFrame:
    """Report the status of each column found in either catalog or in the replayed rows.

    The ``status`` is ``kept``, ``redefined``, ``added``, ``dropped``, or ``undeclared`` for a field
    that neither the catalog nor a statement declares. ``present_count`` counts the rows that have
    the field, and ``filled_count`` those where it is not null.

    Each statement that could not be fully applied also gets a row, with its ``sql_text`` and its
    problem as the status.
    """
    unapplied = steps.dropna(subset="problem").drop("edit").distinct()
    keys = [*TABLE, "col_name"]
    definition = F.struct("col_type", "max_length", "is_required")
    old_def, new_def = F.col("was"), F.col("now")
    status = (
        F.when(
            old_def.isNull(), F.when(new_def.isNull(), "undeclared").otherwise("added")
        )
        .when(new_def.isNull(), "dropped")
        .when(old_def != new_def, "redefined")
        .otherwise("kept")
    )
    counts = (
        replayed_rows.select(*TABLE, F.explode("fields").alias("col_name", "value"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("present_count"), F.count("value").alias("filled_count")
        )
    )
    return (
        old_catalog.select(*keys, definition.alias("was"))
        .join(
            new_catalog.select(*keys, "col_no", definition.alias("now")), keys, "full"
        )
        .join(counts, keys, "full")
        .select(
            *keys,
            status.alias("status"),
            "col_no",
            "now.*",
            "present_count",
            "filled_count",
        )
        .fillna(0, ["present_count", "filled_count"])
        .unionByName(
            unapplied.selectExpr(*TABLE, "problem AS status", "sql_text"), True
        )
    )
