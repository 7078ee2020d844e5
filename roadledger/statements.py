"""The analyses restated in plain DuckDB SQL over the raw tables, as an independent check of their results.

Each statement is a file in the `sql` folder beside its code, and builds on the cleaned tables that
`operators/sql/cleaned_tables.sql` defines.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_CLEANED_TABLES_PATH = _PACKAGE_DIR / "operators" / "sql" / "cleaned_tables.sql"

# Queries that differ from another only in how they are executed.
_QUERY_ALIASES = {
    "accidents_by_department_and_road_broadcast": "accidents_by_department_and_road",
    "accidents_by_department_and_road_sort_merge": "accidents_by_department_and_road",
}


def statement_files() -> dict[str, Path]:
    """The statements by the name of the query in `roadledger.queries` that they restate."""
    files = {
        path.stem: path
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
        if path != _CLEANED_TABLES_PATH
    }
    return files | {variant: files[name] for variant, name in _QUERY_ALIASES.items()}


def load_statement(name: str) -> str:
    """A complete statement, to run where the raw tables are views under their names."""
    return with_cleaned_table_ctes(statement_files()[name].read_text(encoding="utf-8"))


def with_cleaned_table_ctes(query: str) -> str:
    """A query with the definitions of `accidents`, `locations`, `vehicles` and `people` put before it."""
    return (
        f"{_CLEANED_TABLES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})\n"
    )
