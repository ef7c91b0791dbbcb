"""Reference DuckDB SQL for the queries, stored in ``sql/`` next to each Spark implementation.

The SQL favors readability over performance. Tests use it to validate the Spark results.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def plain_sql(name: str) -> str:
    """Return the fully expanded reference SQL for the query ``name``."""
    for path in _PACKAGE.glob(f"**/sql/{name}.sql"):
        return read_sql(path)
    raise KeyError(f"no SQL statement is called {name!r}")


def read_sql(path: Path) -> str:
    """Read a SQL file, expanding each ``{{name}}`` placeholder into a subquery."""
    template = path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{plain_sql(match[1])})", template)
