"""Load the reference DuckDB SQL that tests use to verify each query's results.

Each statement is stored in the ``sql`` folder of its query's package and reads the exports by
name. ``$name`` includes another statement as a subquery, and ``$name(column)`` includes an
expression with ``$value`` replaced by that column.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$(?!value\b)([a-z_]+)(?:\((\w+)\))?")


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a SQL statement with all of its includes expanded."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively expand the statement and expression includes in a SQL string."""

    def render_include(match: re.Match) -> str:
        name, column = match.groups()
        return f"({load_statement(name).replace('$value', column or '')})"

    return _INCLUDE_PATTERN.sub(render_include, sql)
