"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from copydesk.queries import (
    breakdowns,
    copies,
    engagement,
    estimates,
    loading,
    quality,
    reports,
    reruns,
    scoring,
    streams,
    timelines,
)

QUERY_MODULES = (
    reports,
    scoring,
    reruns,
    loading,
    breakdowns,
    timelines,
    copies,
    quality,
    streams,
    estimates,
    engagement,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
