"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crosstide.queries import (
    dashboard,
    exchange,
    ingest,
    learning,
    live,
    signals,
    storage,
    studies,
    trades,
)

QUERY_MODULES = (
    signals,
    exchange,
    ingest,
    storage,
    trades,
    dashboard,
    studies,
    learning,
    live,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
