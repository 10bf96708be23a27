"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify job output."""

import re
from importlib import resources


def load_sql(job: str) -> str:
    """Load the SQL for ``job``, expanding ``{name}`` from ``shared/name.sql``. Queries expect views named after the tables."""
    template = (
        resources.files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"({load_sql(f'shared/{match[1]}')})", template
    )
