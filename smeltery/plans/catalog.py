"""Discovery of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans import (
    changes,
    cleaning,
    corrections,
    customers,
    governance,
    ingestion,
    sales,
    streams,
    upkeep,
    whole_runs,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    whole_runs,
    ingestion,
    cleaning,
    sales,
    customers,
    changes,
    streams,
    upkeep,
    corrections,
    governance,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
