"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundsieve.queries import (
    batch,
    bronze,
    detection,
    history,
    investigation,
    kpi,
    learning,
    profiles,
    quality,
    silver,
    star,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    batch,
    bronze,
    silver,
    detection,
    star,
    history,
    quality,
    kpi,
    investigation,
    streams,
    profiles,
    learning,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
