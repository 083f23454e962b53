"""Access to the reference SQL kept beside each job.

Several jobs have a plain-SQL statement of what they return, written for an
embedded SQL engine (DuckDB dialect) over the same tables registered as views
under their own names.  The test suite runs both and compares results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """Text of ``<package>/sql/<name>.sql``."""
    return resources.files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
