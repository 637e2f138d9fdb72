"""Registry for looking up queries by name at runtime."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.plans import (
    cleaning,
    corrections,
    epidemiology,
    evaluation,
    files,
    patients,
    publishing,
    reports,
    requests,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    files,
    cleaning,
    reports,
    epidemiology,
    patients,
    requests,
    evaluation,
    training,
    publishing,
    corrections,
    streams,
)

# Every public function defined in a query module is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB statement equivalent to the named query, or ``None`` if it has none."""
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)
