"""Jobs over named input tables: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet table per input, named ``<table>.parquet``.  Some
jobs have a SQL statement of the same result beside them (``<job>.sql``), used
to test the Spark job against another engine over the same tables.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def job_sql(name: str) -> str:
    """The SQL statement stating what job ``name`` returns."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def jobs_with_sql() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
