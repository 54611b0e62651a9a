"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

Each lives in the ``sql`` folder next to its job and is written for clarity rather than scale. The tests compare job
outputs against them. A definition declares its dependencies in a ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = " ".join(
        re.findall(r"^-- uses: (.*)$", _read_sql_files()[name], re.MULTILINE)
    ).split()
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def get_definition_names() -> set[str]:
    """Return the names of all SQL definitions, covering both jobs and shared CTEs."""
    return set(_read_sql_files())


def build_sql_definition(name: str) -> str:
    """Build a self-contained query with dependencies as CTEs. Input tables must be registered as same-named views."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
