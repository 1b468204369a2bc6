"""Registry of named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from watchfloor.plans import (
    alerts,
    anomalies,
    exports,
    kpis,
    loads,
    noise,
    operations,
    predictions,
    quality,
    scorecard,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
_REPORT_MODULES = (
    exports,
    quality,
    alerts,
    kpis,
    anomalies,
    scorecard,
    operations,
    noise,
    predictions,
)
_QUERY_MODULES = (*_REPORT_MODULES, loads, upkeep, streams)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` for estimates, models and iterative algorithms."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
