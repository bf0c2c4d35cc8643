"""DuckDB SQL stating what each query returns, used to test the Spark plans.

Each file is named after the query it describes and reads the tables as views under
their own names.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def text(name: str) -> str:
    """The SQL statement for a query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
