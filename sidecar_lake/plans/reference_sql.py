"""Reference SQL of the report jobs, written for DuckDB over the lake's tables.

Each file in ``sql/`` states, in plain SQL over views named after the tables,
what the job of the same name returns with its default parameters. The test
suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of one job."""
    return (_SQL_DIR / f"{name}.sql").read_text()
