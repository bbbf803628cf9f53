"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callyield.plans import (
    audits,
    dashboard,
    ingestion,
    live,
    maintenance,
    modelling,
    publishing,
    segments,
)

MODULES = (
    publishing,
    ingestion,
    dashboard,
    maintenance,
    audits,
    segments,
    live,
    modelling,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
