"""DuckDB SQL that states what the table-shaped jobs return.

Each ``sql/<job>.sql`` file is plain SQL over the raw tables, registered as
views under their own names.  Shared stages live in ``sql/parts`` and are
pulled in where a file has a line ``@<part>``, so the results and entries
rules are written once.  The statements serve as independent checks of the
Spark jobs: the tests run both and compare the rows.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_PART = re.compile(r"^@(\w+)\s*$", re.M)


def _expand(text: str, depth: int = 0) -> str:
    if depth > 5:
        raise ValueError("SQL parts include each other too deeply")
    return _PART.sub(lambda m: _expand((SQL_DIR / "parts" / f"{m.group(1)}.sql").read_text(), depth + 1), text)


def reference_sql() -> dict[str, str]:
    """Job name to its full SQL statement, parts expanded."""
    return {p.stem: _expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
