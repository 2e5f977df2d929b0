"""Reference SQL (DuckDB dialect) stating what some jobs return, over the landing tables
registered as views under their names. Tests compare the Spark jobs with these statements."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of the reference statement ``name`` (a ``.sql`` file of this package)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
