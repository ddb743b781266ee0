"""SQL statements that state what some jobs return, for cross-checking.

Each ``sql/<job>.sql`` file is standard SQL (DuckDB dialect) over the
stored tables registered as views under their own names. They are used
only to check the Spark jobs; the jobs never run them. ``{{job}}`` in a
statement stands for the SQL of another job.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    text = resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: sql(m[1]), text)
