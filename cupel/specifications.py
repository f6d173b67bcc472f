"""Reference SQL queries for validating job results on a single-node engine (DuckDB).

Each job's query is stored in ``<job name>.sql`` next to its module. The queries are written
for clarity rather than speed and share the CTEs defined in ``shared_terms.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def statement_path(job: Callable) -> Path:
    """Return the path of the reference query for ``job``. Estimation and model jobs have no such file."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def load_specification(job: Callable) -> str:
    """Load the reference query that computes the expected result of ``job`` from views of the source tables."""
    return with_shared_ctes(statement_path(job).read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query`` to make it self-contained."""
    shared_ctes = (
        Path(__file__).with_name("shared_terms.sql").read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"
