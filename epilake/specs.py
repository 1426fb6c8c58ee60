"""Reference SQL implementations of the queries, which the tests run in DuckDB.

Each is stored in the ``sql`` directory of its query's package. They favor clarity over performance
and expect the archive's tables to be registered as views with the same names.
"""

from __future__ import annotations

from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    """Load a package's SQL statement ``name``, prefixed with the shared relation definitions."""
    shared_sql = _read_sql_file("epilake.sources", "shared_relations")
    return f"{shared_sql}\nSELECT * FROM (\n{_read_sql_file(package, name)})"


def _read_sql_file(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
