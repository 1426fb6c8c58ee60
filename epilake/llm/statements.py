"""Reference SQL for the queries that can be expressed in plain SQL. Tests run it in DuckDB."""

from __future__ import annotations

from importlib.resources import files


def _read_sql(name: str) -> str:
    return (files("epilake.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


DEDUPLICATED_LINES = _read_sql("deduplicated_lines")
EXACT_DUPLICATES = _read_sql("exact_duplicates")
