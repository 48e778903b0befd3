"""Registry for looking up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tagloom.plans import (
    association,
    learning,
    score_reports,
    scoring,
    search_index,
    stages,
    streams,
    tags,
)

_MODULES = (
    scoring,
    score_reports,
    association,
    tags,
    search_index,
    learning,
    streams,
    stages,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
