"""Registry of plan functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from threadtone.plans import (
    analysis,
    collecting,
    dashboard,
    estimates,
    findings,
    learning,
    loading,
    phrases,
    quality,
    runs,
    streams,
    trends,
)

_MODULES = (
    runs,
    collecting,
    loading,
    analysis,
    dashboard,
    phrases,
    findings,
    trends,
    quality,
    estimates,
    learning,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and name[0] != "_"
}
