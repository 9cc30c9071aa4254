"""Reference implementations of the queries in plain DuckDB SQL, used by tests to verify results.

The statements favour clarity over speed: where a query uses tiling, slicing or salting, its
reference statement compares all pairs. They read the input tables by name. A directive such as
``-- uses: accidents, grid`` includes those other statements as CTEs.
"""

import re
from importlib import resources


def build_statement(name: str) -> str:
    """Build the statement in ``<name>.sql``, including its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether a reference statement with this name exists."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()
