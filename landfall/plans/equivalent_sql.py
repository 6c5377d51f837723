"""Load the plain DuckDB SQL equivalent of a job, for use in tests and as documentation."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# Views shared by several statements, in dependency order: each may reference earlier ones.
_SHARED_VIEWS = (
    "envelopes",
    "change_rows",
    "waiting_lines",
    "ledger_offsets",
    "resume_offsets",
)
# Variants of the shared views that read from depot_messages.
_DEPOT_VIEWS = {"depot_envelopes": "envelopes", "depot_rows": "change_rows"}


def get_job_sql(job: Callable) -> str | None:
    """Return a single query over the data directory's tables, or None if the job has no SQL."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        prepend_shared_views(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def prepend_shared_views(statement: str) -> str:
    """Prepend a CTE for each shared view that the statement depends on."""
    for view in reversed([*_SHARED_VIEWS, *_DEPOT_VIEWS]):
        if re.search(rf"\b{view}\b", statement):
            cte = f"WITH {view} AS MATERIALIZED (\n{_read_view_sql(view)})"
            statement = f"{cte}\nSELECT * FROM (\n{statement})\n"
    return statement


def _read_view_sql(view: str) -> str:
    if view in _DEPOT_VIEWS:
        sql = _read_view_sql(_DEPOT_VIEWS[view]).replace(
            "FROM envelopes", "FROM depot_envelopes"
        )
        return sql.replace("FROM change_messages", "FROM depot_messages")
    return Path(__file__).with_name(f"{view}.sql").read_text(encoding="utf-8")
