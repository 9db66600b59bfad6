"""Reference SQL for the jobs, written for DuckDB.

Each ``<job>.sql`` file states in plain SQL what the job of the same name in
:mod:`storeroom.plans.jobs` returns, over the raw tables registered as views
under their stored names (``customers``, ``orders_us``, ``deliveries``,
``customer_survey_responses``, ``payments``). The test suite runs both and
compares the results row for row. ``{name}`` in a file stands for the query of
that other file. Date-dependent files report as of
2025-01-15.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of one job."""
    path = _HERE / f"{name}.sql"
    if not path.exists():
        raise KeyError(f"no reference SQL for {name!r}")
    text = path.read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda other: f"(\n{load(other[1])})", text)
