"""Plan discovery for the CLI and for validation against reference SQL."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

import fibregrade.plans

Plan = Callable[..., DataFrame]


def _is_plan(function: Callable) -> bool:
    """Check whether a function is public and requires exactly `spark` and `source_dir`."""
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return not function.__name__.startswith("_") and required == ["spark", "source_dir"]


def discover_plans() -> dict[str, Plan]:
    """Return all plans in this package, keyed by name."""
    modules = pkgutil.walk_packages(
        fibregrade.plans.__path__, f"{fibregrade.plans.__name__}."
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and _is_plan(function)
    }


def get_plan_sql(plan: Plan) -> str | None:
    """Return the plan's DuckDB reference query for the default dates, or None if undefined."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
