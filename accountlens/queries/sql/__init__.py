"""Reference implementations of the standard reports in plain DuckDB SQL, written for validation rather than scale.

Each file declares its dependencies on other files with a ``-- uses: a, b`` directive.
"""

from __future__ import annotations

import re
from importlib import resources

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql(name: str) -> str:
    """Load the query in ``<name>.sql``, prepending its transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for directive in _USES_DIRECTIVE_PATTERN.findall(query):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, query)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
