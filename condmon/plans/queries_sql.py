"""Plain SQL statements of what queries return, where SQL can state it exactly.

Each ``sql/<name>.sql`` file states, over the input tables registered as
views under their own names, what the query of that name returns. The
tests run these statements in DuckDB and compare the row multisets.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    """Names of all queries that have a SQL statement."""
    folder = resources.files("condmon.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql_for(name: str) -> str:
    """The SQL statement of what query ``name`` returns."""
    return resources.files("condmon.plans").joinpath("sql", f"{name}.sql").read_text()
