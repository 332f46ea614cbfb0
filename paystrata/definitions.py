"""Reference SQL definitions of the query results, in the DuckDB dialect.

Each definition is stored in ``sql/<query name>.sql`` next to the query's module. It may reference the
input tables and the CTEs in ``layers.sql``, and omits columns that depend on wall-clock time or on
storage. The tests compare each query's output against its definition.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

LAYERS_SQL_PATH = Path(__file__).with_name("layers.sql")


def with_layer_ctes(select_sql: str) -> str:
    """Prepend the layer CTEs so that the statement depends only on the input tables."""
    return f"{LAYERS_SQL_PATH.read_text('utf-8')}SELECT * FROM (\n{select_sql}\n)"


def get_sql_definition(query: Callable) -> str | None:
    """Return the query's reference SQL over the input tables, or ``None`` if SQL cannot define its result."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_layer_ctes(path.read_text("utf-8")) if path.exists() else None
