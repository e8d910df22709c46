"""Reference SQL definitions for validating jobs with exact results against DuckDB.

Each package stores them in its sql directory, one file per result. They favor clear correctness over
performance, and can select from the source tables or from each other by file name. A file name in
braces is a placeholder for that file's SQL, which allows reusing a definition with other inputs.
"""

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_definition(name: str) -> str:
    """Return a self-contained query that computes the named result from the source tables."""
    return prepend_dependencies(f"SELECT * FROM {name}")


def prepend_dependencies(query: str) -> str:
    """Prepend the definitions that a query depends on as CTEs, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in SQL_FILES and name not in ctes:
                body = _read_sql(name)
                collect_dependencies(body)
                ctes[name] = body

    query = _expand_placeholders(query)
    collect_dependencies(query)
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)" if ctes else query


def _read_sql(name: str) -> str:
    return _expand_placeholders(SQL_FILES[name].read_text(encoding="utf-8"))


def _expand_placeholders(query: str) -> str:
    return re.sub(r"\{(\w+)\}", lambda match: _read_sql(match[1]), query)
