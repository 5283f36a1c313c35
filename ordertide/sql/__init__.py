"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

``order_records.sql`` holds the shared CTEs (parsed and validated records,
latest versions, fact lines and dimensions); each ``<query>.sql`` holds the
final SELECT of one query.  Tests run them with DuckDB over the same tables
and compare with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = "order_records.sql"


def reference_sql(name: str) -> str:
    """The complete statement for query ``name``."""
    shared = (_HERE / _SHARED).read_text()
    return shared.rstrip() + "\n" + (_HERE / f"{name}.sql").read_text()


def reference_queries() -> dict[str, str]:
    """Every query with reference SQL, by name."""
    names = sorted(p.stem for p in _HERE.glob("*.sql") if p.name != _SHARED)
    return {n: reference_sql(n) for n in names}
