"""Reference SQL for the jobs whose result SQL can state.

Each ``sql/<name>.sql`` file computes, in DuckDB's dialect over the input
tables registered as views under their table names, exactly what the job
``<name>`` returns.  The test suite runs both and compares them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _body(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(l for l in lines if not l.startswith("--")).strip()


def sql_text(name: str) -> str:
    """The SQL of ``name``, with each ``{{other}}`` replaced by the query ``other`` as a subquery."""
    return _INCLUDE.sub(lambda m: f"({sql_text(m.group(1))})", _body(name))


def all_sql() -> dict[str, str]:
    return {name: sql_text(name) for name in sql_names()}
