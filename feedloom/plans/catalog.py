"""Plan discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedloom import plans
from feedloom.errors import UsageError
from feedloom.sources.dataset import Inputs

Plan = Callable[[SparkSession, Inputs], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return this package's public functions whose first parameters are ``spark`` and ``inputs``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = (importlib.import_module(module.name) for module in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_plan(function)
    }


def get_plan(name: str) -> Plan:
    """Return the named plan, or raise ``UsageError`` if it does not exist."""
    plans_by_name = discover_plans()
    if name not in plans_by_name:
        raise UsageError(
            f"unknown plan {name!r}; expected one of {', '.join(sorted(plans_by_name))}"
        )
    return plans_by_name[name]


def _is_plan(function: Callable) -> bool:
    is_public = not function.__name__.startswith("_")
    return is_public and list(inspect.signature(function).parameters)[:2] == [
        "spark",
        "inputs",
    ]
