"""Discover the predefined queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from stockwright import plans


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``stockwright.plans`` functions that take ``data_dir``, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
