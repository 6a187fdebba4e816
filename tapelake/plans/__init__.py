"""Predefined jobs over a directory of input tables. Each is called as ``plan(spark, data_dir)`` and returns a DataFrame.

Plans that need stored tables create a new site in the cluster's shared directory, so existing sites are never modified.
To run against your own site, call the underlying function in ``tapelake.jobs`` or ``tapelake.streaming``.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def available_plans() -> dict[str, Plan]:
    """Discover all plans in this package and return them keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
