"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

The statements favour readability over performance because they exist to validate the Spark plans.
A SQL file can declare dependencies on other files with a ``-- uses: one, two`` line.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_statement(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql_statement(name: str) -> str:
    """Build a self-contained SQL statement for the query ``name``, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_text})"
        for cte_name, sql_text in _resolve_sql_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_steps(name: str) -> dict[str, str]:
    """Return the SQL for ``name`` and its transitive dependencies, in topological order."""
    sql_text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for dependency_list in _USES_PATTERN.findall(sql_text):
        for dependency in dependency_list.split(", "):
            ctes |= _resolve_sql_steps(dependency)
    return ctes | {name: sql_text}
