"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickwright.queries import (
    dashboard,
    ingest,
    learning,
    market,
    marts,
    monitoring,
    polling,
    prices,
    streams,
    upkeep,
)

MODULES = (
    polling,
    ingest,
    marts,
    dashboard,
    upkeep,
    monitoring,
    prices,
    market,
    streams,
    learning,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
