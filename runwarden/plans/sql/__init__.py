"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes the same rows as the query of that name,
written independently over the same tables registered as views under their
table names. The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
