"""Reference implementations of the queries, written as DuckDB SQL over the input tables.

`sql/` has a directory for each module of this package, and `sql/shared/` holds the CTEs shared
by several statements. The tests compare each query with its reference statement. A header line
such as `-- reads: a, b` declares the other statements that a statement depends on as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in Path(__file__).with_name("sql").glob("*/*.sql")
}


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_SQL_FILES)


def definition(name: str) -> str:
    """Return the SQL for statement `name`, with its transitive dependencies included as CTEs."""
    sql_by_name: dict[str, str] = {}

    def add_with_dependencies(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        header_match = re.match(r"-- reads: (.*)", sql)
        for dependency in header_match[1].split(", ") if header_match else ():
            add_with_dependencies(dependency)
        sql_by_name.setdefault(cte_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
