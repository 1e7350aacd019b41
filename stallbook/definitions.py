"""Reference SQL definitions for the queries.

A query's ``sql/<name>.sql``, in the same directory as its module, defines the expected result in
straightforward DuckDB SQL that is not optimized for scale. The tests validate each query against it.
"""

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(query: Callable) -> str | None:
    """Return the query's reference SQL, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_path = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
