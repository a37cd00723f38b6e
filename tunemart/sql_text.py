"""Load the plain SQL equivalent (DuckDB dialect) of a query."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for ``name``."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Return one self-contained statement, with each ``{{other}}`` replaced by ``other.sql``."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"({load_sql(match[1])})", sql)
