"""Discover reports by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyward import queries


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function in this package whose first two parameters are ``spark`` and ``folder``."""
    module_names = [entry.name for entry in pkgutil.iter_modules(queries.__path__)]
    modules = [
        importlib.import_module(f".{name}", __package__) for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
