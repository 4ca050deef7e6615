"""Reference SQL implementations that specify and validate the queries.

Each package keeps these statements in its ``sql`` folder. They use DuckDB's dialect and read views named after
the input tables. A statement may reference another as ``{{name}}``. They are run only by tests.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a named SQL statement with all references expanded."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Inline each ``{{name}}`` reference as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
