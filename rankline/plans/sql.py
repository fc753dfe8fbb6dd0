"""Reference SQL kept beside the jobs.

Each ``<name>.sql`` file in this folder states in plain SQL (DuckDB dialect,
over the raw tables registered as views under their own names) what the job
of the same name returns. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str, package: str = "rankline.plans") -> str:
    """Text of ``<name>.sql`` in ``package`` (the jobs' folder by default)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
