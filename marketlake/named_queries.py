"""Registry of named queries: the ``(spark, folder)`` functions in each ``queries`` module."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from marketlake.analytics import queries as analytics
from marketlake.lookups import queries as lookups
from marketlake.ml import queries as ml
from marketlake.plans import queries as plans
from marketlake.quality import queries as quality
from marketlake.streaming import queries as streaming


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return get_public_functions(plans, quality, lookups, analytics, ml, streaming)


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions in definition order, excluding imported ones."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
