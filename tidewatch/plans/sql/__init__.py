"""Reference SQL of the jobs whose result plain SQL can state.

Each ``<query>.sql`` file computes the same rows as the job of that name,
in DuckDB's dialect over the source tables registered as views under their
own names, with the session time zone set to UTC.  The test suite runs
both and compares them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
