"""Reference SQL statements for validating query results against DuckDB.

Each domain package stores them in its ``sql`` directory, one file per result. A statement reads the
input tables by name and can include another statement as a subquery with a ``{name}`` placeholder.
The statements are only used by tests and are excluded from the installed package.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def load(*extra_roots: Path) -> dict[str, str]:
    """Return the statements in the package and ``extra_roots`` by name, with includes expanded."""
    roots = (Path(__file__).parent, *extra_roots)
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for root in roots
        for path in sorted(root.glob("*/sql/*.sql"))
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in templates}
