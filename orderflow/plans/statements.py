"""Reference SQL that defines a plan's expected output, written for clarity rather than scale.

The statements use the DuckDB dialect and query the exported tables by name. The tests compare each
plan with its reference SQL, if it has any.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    return _list_sql_names(_SQL_FOLDER)


def load_statement(plan_name: str) -> str:
    """Load a plan's SQL and prepend the shared subqueries it references as CTEs."""
    sql = (_SQL_FOLDER / f"{plan_name}.sql").read_text()
    ctes = ",\n".join(
        f"{name} AS (\n{subquery})"
        for name, subquery in _resolve_shared_subqueries(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_shared_subqueries(sql: str) -> dict[str, str]:
    """Recursively collect the shared subqueries referenced by ``sql``, in dependency order."""
    subqueries = {}
    for name in _list_sql_names(_SQL_FOLDER / "shared"):
        if re.search(rf"\b{name}\b", sql):
            subquery = (_SQL_FOLDER / "shared" / f"{name}.sql").read_text()
            subqueries |= {**_resolve_shared_subqueries(subquery), name: subquery}
    return subqueries


def _list_sql_names(folder) -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql") for entry in folder.iterdir() if entry.is_file()
    )
