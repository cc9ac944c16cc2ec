"""Unoptimized DuckDB SQL reference implementations of the jobs.

The tests compare each job with the SQL file of the same name. A file's first line may be a
`-- uses:` header listing other files to include as CTEs; `marker_risks as scored` aliases one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDERS = (Path(__file__).parent, Path(__file__).parents[2] / "streaming" / "sql")


def load_query(name: str, folders: Sequence[Path] = SQL_FOLDERS) -> str:
    """Load a self-contained query over the input tables, inlining its dependencies as CTEs."""
    sql_paths = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    ctes: dict[str, str] = {}

    def resolve_query(query_name: str) -> str:
        sql = sql_paths[query_name].read_text(encoding="utf-8")
        header = re.match(r"-- uses: (.*)", sql)
        for dependency in header[1].split(", ") if header else ():
            source, _, alias = dependency.partition(" as ")
            if (alias or source) not in ctes:
                ctes[alias or source] = resolve_query(source)
        return sql

    ctes["result"] = resolve_query(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM result"
