"""Reference SQL of the reports whose results plain SQL can state.

Each ``<name>.sql`` file beside the operator that computes the report is
DuckDB SQL over the archive tables registered as views under their names.
Tests compare the Spark result with it.
"""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGES = ("tidewatch.operators",)


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL for every reference SQL file in the library."""
    found: dict[str, str] = {}
    for package in _SQL_PACKAGES:
        folder = resources.files(package).joinpath("sql")
        if not folder.is_dir():
            continue
        for item in sorted(folder.iterdir(), key=lambda p: p.name):
            if item.name.endswith(".sql"):
                found[item.name[: -len(".sql")]] = item.read_text()
    return found
