"""Unoptimized reference SQL queries that define each job's expected output.

The queries live in the ``sql`` directory of the job's package, use the DuckDB dialect and read the
tables in a data directory. Tests compare each job against its query. A ``${package/name}``
placeholder includes the text of another query.
"""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+/\w+)\}")


def load_sql_definition(name: str) -> str:
    """Load the query named ``package/name`` and recursively expand its includes."""
    package, stem = name.split("/")
    sql = (resources.files("vaxtally") / package / "sql" / f"{stem}.sql").read_text(
        "utf-8"
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: load_sql_definition(match[1]), sql
    ).strip()
