"""Reference SQL queries that define each job's expected output.

A job whose result can be expressed exactly has a ``<job>.sql`` file in its package, written for DuckDB over
views named after the input tables. The queries favour clarity and correctness over performance: they
document the jobs, and the tests compare job output against them.
"""

from pathlib import Path
from string import Template


class _Subqueries(dict):
    def __missing__(self, name: str) -> str:
        return f"(\n{load_sql(name)})"


def expand_sql(statement: str) -> str:
    """Replace each ``$other`` placeholder with the contents of ``other.sql`` as a subquery."""
    return Template(statement).substitute(_Subqueries())


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` and expand its subquery placeholders."""
    for path in Path(__file__).parent.glob(f"*/{name}.sql"):
        return expand_sql(path.read_text(encoding="utf-8"))
    raise FileNotFoundError(f"no SQL statement named {name}")
