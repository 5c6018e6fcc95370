"""Load the DuckDB reference queries that tests compare job results against.

Each job's query is stored next to its module, in a `.sql` file of the same name. It references the
input tables by name and may use the views defined in `shared_views.sql`.
"""

from pathlib import Path
from types import ModuleType


def get_job_sql(job: ModuleType) -> str:
    """Return the self-contained reference query for a job module."""
    return load_sql(Path(job.__file__).with_suffix(".sql"))


def load_sql(path: Path) -> str:
    """Read a query from `path` and prepend the shared view definitions."""
    views = Path(__file__).with_name("shared_views.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
