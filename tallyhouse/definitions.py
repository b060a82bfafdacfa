"""Reference SQL definitions of the results, stored in ``sql/`` next to the code that computes them.

They are written in DuckDB SQL over a dataset's tables and specify the expected output without regard to scale.
The tests compare the Spark jobs against them. A definition can select from any other by its file name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def list_definition_names() -> set[str]:
    return set(_load_sql_files())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs in topological order."""
    sql_by_name = _load_sql_files()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            sql_by_name.keys()
            & re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
