"""Reference SQL for DuckDB stating what the reports and loaders return.

``archive_facts.sql`` derives the stored facts and scored pairs from the raw
tables as common table expressions; each ``<query>.sql`` file is the final
SELECT of one query over them.  The SQL is a test oracle: it runs in DuckDB
over the same Parquet tables, registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
BASE = "archive_facts"


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != BASE)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for one query."""
    base = (_HERE / f"{BASE}.sql").read_text()
    return base + (_HERE / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in names()}
