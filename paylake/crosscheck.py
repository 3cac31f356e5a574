"""Reference DuckDB SQL for independently validating the results of the named queries.

Each package stores its statements in ``sql/NAME.sql``. They read the source tables by their
original names and favour clarity over scalability. A statement declares its dependencies with a
``-- uses: first, second`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return all statement names, including those used only as dependencies."""
    return sorted(_load_statements())


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return [
        *dict.fromkeys(
            cte for dep in direct_deps for cte in _resolve_dependencies(dep)
        ),
        name,
    ]


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
