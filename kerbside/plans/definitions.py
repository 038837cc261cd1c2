"""Reference SQL definitions of the plans, in the DuckDB dialect, used to validate results."""

from __future__ import annotations

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"^-- include (.+)$", re.MULTILINE)


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a SQL definition."""
    filenames = (entry.name for entry in _SQL_FOLDER.iterdir() if entry.is_file())
    return sorted(name.removesuffix(".sql") for name in filenames)


def load_sql_definition(name: str) -> str:
    """Load a plan's SQL, expanding `-- include x, y` to the named queries from `sql/shared`."""

    def expand_include(match: re.Match) -> str:
        return ", ".join(
            load_sql_definition(f"shared/{query_name}").rstrip()
            for query_name in match[1].split(", ")
        )

    return _INCLUDE_PATTERN.sub(
        expand_include, (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    )
