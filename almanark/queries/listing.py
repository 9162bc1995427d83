"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from almanark.queries import (
    comparisons,
    estimates,
    geography,
    history,
    ingestion,
    learning,
    quality,
    series,
    steps,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    ingestion,
    warehouse,
    quality,
    history,
    series,
    comparisons,
    geography,
    estimates,
    learning,
    streams,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
