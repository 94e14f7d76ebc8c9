"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its ``sql`` directory. They favor clarity over scalability, and the tests validate the
Spark jobs against them. A definition may select from another by its file name.
"""

import re
from collections.abc import Iterable
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_sql_definitions(extra_dirs: Iterable[Path] = ()) -> dict[str, str]:
    """Load all definitions by name, inlining dependencies as CTEs so each needs only the raw tables and feeds."""
    search_dirs = [Path(__file__).parent, *extra_dirs]
    queries = {
        path.stem: path.read_text("utf-8")
        for root in search_dirs
        for path in root.rglob("sql/*.sql")
    }
    deps = {
        name: sorted(queries.keys() & _TABLE_REFERENCE_PATTERN.findall(sql))
        for name, sql in queries.items()
    }

    cte_names: dict[str, list[str]] = {}
    for name in TopologicalSorter(deps).static_order():
        cte_names[name] = [
            *dict.fromkeys(cte for dep in deps[name] for cte in cte_names[dep]),
            name,
        ]

    def build_statement(name: str) -> str:
        clauses = ",\n".join(f"{cte} AS (\n{queries[cte]})" for cte in cte_names[name])
        return f"WITH {clauses}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(queries)}
