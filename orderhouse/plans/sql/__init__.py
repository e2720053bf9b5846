"""Reference SQL (DuckDB dialect) stating what each query returns, used by the tests.

Each ``<query>.sql`` reads the exported tables as views named after them and returns the
same columns as the Spark query of that name.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
