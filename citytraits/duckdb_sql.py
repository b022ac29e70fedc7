"""Short, single-node DuckDB SQL reference implementations of the jobs, used to validate the Spark results.

Each ``<job>.sql`` is in the ``sql`` directory next to the job's code and reads the input tables as
views of the same name. Shared CTEs are in ``plans/sql/terms``; a file declares the ones it depends
on with a line such as ``-- uses: members, posts``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_CTE_DIR = _PACKAGE_DIR / "plans" / "sql" / "terms"


def names() -> list[str]:
    """Return the sorted names of the jobs that have a SQL implementation."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def build_job_sql(job: str) -> str:
    """Build a self-contained SQL statement that computes the job's result."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{job}.sql")
    return prepend_shared_ctes(path.read_text(encoding="utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                definition = (_CTE_DIR / f"{name}.sql").read_text(encoding="utf-8")
                collect_dependencies(definition)
                ctes.setdefault(name, definition)

    collect_dependencies(query)
    if not ctes:
        return query
    definitions = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query}\n)"
