"""DuckDB SQL that states, independently of Spark, what some jobs return.

Each file is named after the job it checks and reads the raw tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
