"""Equivalent SQL (DuckDB dialect) for results that plain SQL can state.

Each ``<name>.sql`` file computes the same rows as the library result of that name over the
store tables registered as views under their table names. Tests compare the two; the Spark
code never runs this SQL.
"""

from __future__ import annotations

from pathlib import Path

# Batch results keep their SQL here; streaming results beside the streaming jobs.
_FOLDERS = (Path(__file__).parent, Path(__file__).parent.parent.parent / "streaming" / "sql")


def oracle_queries() -> dict[str, str]:
    return {path.stem: path.read_text() for folder in _FOLDERS for path in sorted(folder.glob("*.sql"))}
