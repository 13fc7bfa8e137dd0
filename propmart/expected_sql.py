"""Reference SQL for the jobs, in DuckDB's dialect.

The queries live in ``sql/`` directories next to the jobs, favor clarity over scalability, and
serve as an independent test oracle. A file can start with ``-- uses: a, b`` to reference the
results of ``a.sql`` and ``b.sql`` as tables.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def expected_sql(name: str) -> str:
    """Return ``name.sql`` as one query over a data directory, with its dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        dependencies[cte_name] = _get_dependencies(cte_name)
        pending.extend(dependencies[cte_name])
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_expected_sql(name: str) -> bool:
    """Return whether ``name.sql`` exists."""
    return name in _load_statements()


def _get_dependencies(name: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    return [dependency for line in lines for dependency in line.split(", ")]


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
