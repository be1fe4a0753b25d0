"""Reference SQL for the jobs, one file per job, written for DuckDB over the tables as views.

Each statement states what its job returns with plain joins and aggregates, sharing
nothing with the Spark plans. The tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL for the job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Every job with reference SQL in this folder."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
