"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from pathlib import Path


def load_sql(name: str) -> str:
    """Load the SQL for a query over the `documents`, `pages` and `benchmark` views."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
