"""Runnable jobs ``job(spark, data_dir) -> DataFrame`` over the service tables.

Jobs whose result can be stated in plain SQL ship that SQL beside them in
``plans/sql/<job>.sql`` (DuckDB dialect, over views named after the
tables).  The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
