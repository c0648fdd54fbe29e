"""SQL (DuckDB dialect) stating what several queries return, used to test them.

Each file is named for the query it describes and runs over the store tables
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
