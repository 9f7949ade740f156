"""DuckDB statements that state what a query returns, kept beside its code.

Each ``<query>.sql`` file is a plain SQL statement over the stored tables
registered as views under their own names.  They are used as independent
oracles in the test suite.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["coinmill.operators", "coinmill.sources", "coinmill.plans", "coinmill.streaming"]


def oracle_sql(name: str) -> str:
    """The DuckDB statement for ``name``; KeyError when there is none."""
    for package in _PACKAGES:
        candidate = resources.files(package) / f"{name}.sql"
        if candidate.is_file():
            return candidate.read_text()
    raise KeyError(name)


def available() -> list[str]:
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[:-4])
    return sorted(names)
