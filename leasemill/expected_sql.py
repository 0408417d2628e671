"""Reference queries in DuckDB SQL for validating job output.

Each query is a ``.sql`` file next to its job. It may select from the input tables and from other queries by file
name. A ``-- with A in place of B`` directive makes those queries read A wherever they reference B.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- with (\w+) in place of (\w+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str, statements: Mapping[str, str]) -> list[str]:
    direct_deps = [
        table
        for table in _TABLE_REFERENCE_PATTERN.findall(statements[name])
        if table in statements
    ]
    return [
        *dict.fromkeys(
            dep
            for table in direct_deps
            for dep in _resolve_dependencies(table, statements)
        ),
        name,
    ]


def has_expected_sql(name: str) -> bool:
    """Return whether a reference query exists for ``name``."""
    return name in _load_statements()


def build_expected_sql(name: str) -> str:
    """Build a self-contained reference query for ``name``, with its dependencies inlined as CTEs."""
    statements = dict(_load_statements())
    for replacement, original in _SUBSTITUTION_PATTERN.findall(statements[name]):
        statements[original] = f"SELECT * FROM {replacement}\n"
    ctes = ",\n".join(
        f"{cte} AS (\n{statements[cte]})"
        for cte in _resolve_dependencies(name, statements)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
