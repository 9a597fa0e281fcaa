"""DuckDB SQL stating the expected result of queries, one ``<query>.sql`` file
each, over the input tables registered as views under their own names.

Tests run the SQL next to the Spark query and compare the results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    """Every query name with its SQL text."""
    folder = resources.files(__package__)
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
