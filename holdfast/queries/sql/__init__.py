"""Reference DuckDB SQL for verifying query results.

Each file is written from the specification of a result and shares no logic with the Spark code. It
reads the data directory's tables as views, and `{{name}}` includes another file as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def load_sql(name: str) -> str:
    """Load the named SQL file, recursively expanding includes into subqueries."""
    template = (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
