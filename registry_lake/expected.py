"""DuckDB reference queries that independently compute the expected results of jobs.

The queries are stored in ``sql`` directories next to the jobs and read :class:`Dataset` tables as
views. A query declares its dependencies on other queries in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expected_sql(name: str) -> str | None:
    """Return a job's self-contained reference query, or None if it has no SQL equivalent."""
    if name not in _FILES:
        return None
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _FILES[cte_name].read_text(encoding="utf-8")
        uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
