"""Reference DuckDB SQL definitions of the job results under the default settings.

Each package stores them in its ``sql`` directory, one SELECT per file. They favor clear
correctness over performance, and the tests validate the Spark jobs against them.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_definitions() -> list[str]:
    return sorted(_load_statements())


def _find_dependencies(statement: str) -> list[str]:
    referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement)
    return sorted(_load_statements().keys() & referenced_tables)


def with_dependencies(statement: str) -> str:
    """Prepend a SELECT statement's transitive dependencies as CTEs."""
    graph: dict[str, list[str]] = {}
    pending = _find_dependencies(statement)
    while pending:
        name = pending.pop()
        if name not in graph:
            graph[name] = _find_dependencies(_load_statements()[name])
            pending += graph[name]
    ctes = [
        f"{name} AS MATERIALIZED (\n{_load_statements()[name]})"
        for name in TopologicalSorter(graph).static_order()
    ]
    return f"WITH {', '.join(ctes)}\n{statement}" if ctes else statement


def get_definition_sql(name: str) -> str:
    """Return a single query that computes the named result from the input tables."""
    if name not in _load_statements():
        raise KeyError(f"{name} has no SQL definition")
    return with_dependencies(f"SELECT * FROM {name}")
