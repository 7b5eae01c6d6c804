"""Independent DuckDB SQL reference implementations of the queries, over views named after the tables."""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql(name: str, folder: Path = SQL_DIR) -> str:
    """Load `<name>.sql`, recursively replacing each `${part}` with `shared/<part>.sql`."""
    sql = (folder / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql(match[1], SQL_DIR / 'shared')})", sql
    )
