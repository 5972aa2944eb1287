"""Reference SQL queries for cross-checking job results against a second engine (DuckDB).

Each ``sql/<job>.sql`` file is stored next to its job's code. It references the input tables by name
and may use the CTEs defined in ``star.sql``.
"""

import re
from importlib import resources
from pathlib import Path


def with_star_ctes(query: str) -> str:
    """Prepend the CTEs from ``star.sql`` to make a query self-contained."""
    star_ctes = (Path(__file__).parent / "star.sql").read_text(encoding="utf-8")
    return star_ctes + re.sub(r"\AWITH\b", ",", query)


def load_crosscheck_sql(package: str = __package__) -> dict[str, str]:
    """Load a package's reference queries as self-contained SQL, keyed by job name."""
    sql_paths = sorted(Path(resources.files(package)).glob("*/sql/*.sql"))
    return {
        path.stem: with_star_ctes(path.read_text(encoding="utf-8"))
        for path in sql_paths
    }
