"""DuckDB reference SQL that the tests use to verify the results of the named queries.

The SQL favours readability over performance. A ``{{name}}`` placeholder expands to the statement
of that name as a subquery.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).with_name("sql").rglob("*.sql")}


def load_duckdb_sql(name: str) -> str:
    """Load the SQL statement ``name`` and recursively expand its placeholders.

    The statement reads from views named after the input tables.
    """
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_duckdb_sql(match[1])})",
        SQL_FILES[name].read_text(encoding="utf-8"),
    )
