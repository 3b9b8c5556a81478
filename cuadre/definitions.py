"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores its definitions in a ``sql`` folder next to its code. They favor readability
over scalability, and the tests compare the Spark jobs' results against them.

A file declares its dependencies in ``-- uses:`` lines, where ``x_of_y`` means definition ``x``
computed from the rows of ``y`` instead of from the stored raw tables.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_RAW_SCAN_NAME = "raw_parquet_scan"


@cache
def _load_sql_files() -> dict[str, str]:
    sql_paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_paths}


def has_definition(name: str) -> bool:
    return name in _load_sql_files()


def definition(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a self-contained SQL statement for ``name``, with optional CTE overrides."""
    ctes = {cte: _get_sql_statement(cte) for cte in _resolve_dependencies(name)} | dict(
        overrides or {}
    )
    if not ctes:
        return _get_sql_statement(name)
    cte_clauses = ",\n".join(
        f"{cte} AS (\n{statement})" for cte, statement in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM (\n{_get_sql_statement(name)})"


def _get_sql_statement(name: str) -> str:
    model, _, source = name.partition("_of_")
    return (
        definition(model, {_RAW_SCAN_NAME: f"SELECT * FROM {source}"})
        if source
        else _load_sql_files()[name]
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    source = name.partition("_of_")[2]
    direct_deps = source or " ".join(
        re.findall(r"^-- uses: (.*)$", _load_sql_files()[name], re.MULTILINE)
    )
    ordered_deps = [
        cte for dep in direct_deps.split() for cte in (*_resolve_dependencies(dep), dep)
    ]
    return list(dict.fromkeys(ordered_deps))
