"""Reference queries in DuckDB SQL, used to verify job results on small datasets.

Each ``<name>.sql`` is stored next to the code of the job or stage it defines. A ``-- uses: a, b``
line declares its dependencies: the other queries that it reads as tables.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_query(name: str) -> str:
    """Load a reference query with its dependencies resolved."""
    return resolve_dependencies(_read_sql_file(name))


def resolve_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
            for name in line.split(", "):
                if name not in dependencies:
                    collect_dependencies(_read_sql_file(name))
                    dependencies[name] = _read_sql_file(name)

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{query})" for name, query in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql


def _read_sql_file(name: str) -> str:
    (path,) = _SQL_DIR.glob(f"*/{name}.sql")
    return path.read_text(encoding="utf-8")
