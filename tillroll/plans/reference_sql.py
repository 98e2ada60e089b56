"""Reference SQL for the exact queries, as independent checks of the Spark jobs.

Each ``sql/<query>.sql`` file holds the final statement of one query; it runs
after the shared definitions in ``sql/lake.sql`` (standardized, Silver and Gold
tables as common table expressions) over the five raw extracts registered as
views named ``categories``, ``products``, ``stores``, ``sale_txns`` and
``warranty_claims``.  The dialect is DuckDB's.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("tillroll.plans") / "sql"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name != "lake.sql")


def reference_sql(name: str) -> str:
    """The complete statement for ``name``: shared definitions, then the query."""
    lake = (_SQL / "lake.sql").read_text()
    body = (_SQL / f"{name}.sql").read_text()
    return f"WITH {lake}\n{body}"
