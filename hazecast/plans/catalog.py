"""Named query discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazecast.plans import (
    diagnostics,
    features,
    forecasts,
    imports,
    quality,
    reports,
    runs,
    source,
    streams,
    training,
    upkeep,
)

QUERY_MODULES = (
    source,
    imports,
    quality,
    features,
    upkeep,
    runs,
    training,
    forecasts,
    diagnostics,
    reports,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
