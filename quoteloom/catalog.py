"""Registry of built-in queries and their SQL equivalents.

A query is a public function in a package's `queries` module. If it can be expressed in SQL, the
package's `sql` directory has a DuckDB statement of the same name, over views named after the tables.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import queries as analytics
from quoteloom.models import queries as models
from quoteloom.plans import queries as plans
from quoteloom.quality import queries as quality
from quoteloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, streaming, quality, analytics, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def get_equivalent_sql(query: Query) -> str | None:
    """Return a self-contained DuckDB statement equivalent to `query`, or None if there is none."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        prepend_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared data-cleaning CTEs that `statement` references, such as `daily_bars`."""
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_shared_ctes(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_shared_ctes(statement: str) -> dict[str, str]:
    """Recursively load the `operators/sql` CTEs that `statement` references, in dependency order."""
    ctes: dict[str, str] = {}
    for name in _TABLE_REFERENCE_PATTERN.findall(statement):
        sql_file = files("quoteloom.operators") / "sql" / f"{name}.sql"
        if sql_file.is_file():
            cte_sql = sql_file.read_text(encoding="utf-8")
            ctes |= _resolve_shared_ctes(cte_sql) | {name: cte_sql}
    return ctes
