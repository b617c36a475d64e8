"""Predefined queries. Each takes a session and a directory of input tables, and returns a DataFrame.

Queries are grouped by topic and only compose library functions. Any files they write stay in the shared
checkpoint directory until the application ends. If a query can be expressed in SQL, the equivalent statement
is stored alongside it as ``<query>.sql``; see :mod:`thermotel.plans.definitions`.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "enrichment",
    "files",
    "incremental",
    "geocoding",
    "quality",
    "spatial",
    "climate",
    "learning",
    "streams",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of all topic modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
