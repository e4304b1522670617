"""Reference implementations of the queries in plain DuckDB SQL, used to verify the Spark code. Not tuned for scale.

The SQL for ``<module>.py`` is in ``sql/<module>/``. Each file contains one ``SELECT`` and is named after its
result. It can reference the input tables, as well as other SQL files by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_sql_statements(*extra_folders: Path) -> dict[str, str]:
    """Load each SQL file as a self-contained statement, with its dependencies included as CTEs."""
    sql_by_name = {
        path.stem: path.read_text("utf-8")
        for folder in (_SQL_FOLDER, *extra_folders)
        for path in folder.rglob("*.sql")
    }

    def resolve_build_order(name: str) -> list[str]:
        dependencies = [
            table
            for table in dict.fromkeys(_TABLE_NAME.findall(sql_by_name[name]))
            if table in sql_by_name
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        cte
                        for table in dependencies
                        for cte in resolve_build_order(table)
                    ),
                    name,
                ]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
            for cte in resolve_build_order(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(sql_by_name)}
