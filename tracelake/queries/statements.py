"""Independent DuckDB SQL reference queries for validating results on small datasets."""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_statement(name: str, folder: Path = SQL_FOLDER) -> str:
    """Load the statement in ``<name>.sql``, ready to run against a data folder's tables."""
    return prepend_view_definitions((folder / f"{name}.sql").read_text())


def prepend_view_definitions(sql: str) -> str:
    """Prepend CTEs for the shared views in ``sql/views`` that the statement references."""
    views: dict[str, str] = {}
    _collect_view_definitions(sql, views)
    if not views:
        return sql
    ctes = ",\n".join(f"{view} AS (\n{view_sql})" for view, view_sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _collect_view_definitions(sql: str, views: dict[str, str]) -> None:
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        view_path = SQL_FOLDER / "views" / f"{name}.sql"
        if name not in views and view_path.exists():
            _collect_view_definitions(view_path.read_text(), views)
            views[name] = view_path.read_text()
