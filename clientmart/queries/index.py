"""Registry of query functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clientmart.queries import (
    deposits,
    gold,
    landing,
    members,
    models,
    privacy,
    quality,
    reports,
    runs,
    silver,
    streams,
    timelines,
)

_MODULES = (
    runs,
    landing,
    silver,
    gold,
    quality,
    privacy,
    deposits,
    members,
    timelines,
    reports,
    streams,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
