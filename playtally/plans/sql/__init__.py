"""What each exact query returns, stated once more in plain SQL (DuckDB's dialect).

The statements ignore scale and share no code with the queries, which makes them a second opinion
for the tests. They read the tables of a data folder as views, and give times as UTC wall clocks.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_sql_file(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """The statement ``name``, with each ``{{other}}`` replaced by that statement as a subquery."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda include: f"(\n{load_sql(include[1])})", text)
