"""Reference DuckDB SQL defining each query's expected result, stored in `sql/` next to its code.

Jobs never run these statements. They document the results, and tests compare job output to them.
"""

import re
from functools import cache
from pathlib import Path


@cache
def spec_files() -> dict[str, Path]:
    """Return the path of every SQL spec in the package, keyed by query name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def spec_sql(name: str) -> str:
    """Build the SQL for the named spec, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(spec_name: str) -> None:
        sql = spec_files()[spec_name].read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if source in spec_files() and source not in ctes:
                add_cte(source)
        ctes[spec_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
