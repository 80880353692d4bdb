"""Reference implementations of the queries in plain DuckDB SQL, for independent verification.

Each query's SQL is stored next to its code, in ``sql/<function name>.sql``. It may read the tables
of a dataset and the shared CTEs in ``warehouse/sql/common_tables.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def get_plain_sql(query: Callable) -> str | None:
    """Return the query's reference SQL statement, or None if it has no exact SQL equivalent."""
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    return prepend_ctes(sql_file.read_text("utf-8"))


def prepend_ctes(statement: str) -> str:
    """Prepend the shared CTE definitions to a SQL statement."""
    cte_file = files("aisleflow.warehouse") / "sql" / "common_tables.sql"
    return f"{cte_file.read_text('utf-8')}SELECT * FROM (\n{statement}\n)"
