"""DuckDB SQL that states what a query returns, one file per query.

The SQL is a second, independent statement of the semantics (valid ISO dates,
null groups, orphan handling) used to test the Spark plans; it is not executed
by the library.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
