"""Reference SQL (DuckDB dialect) stating what several reports return.

Each file is written in a different shape from the Spark plan (joins to
aggregates instead of window tricks, ``date_diff`` instead of epoch
arithmetic) so that comparing the two is an independent check.  The SQL
reads the input tables as views named after the tables.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
