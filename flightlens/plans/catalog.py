"""Discovery of the predefined queries by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flightlens import plans


class Plan(NamedTuple):
    """A query and its equivalent DuckDB SQL, if it can be expressed in SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def discover_plans() -> dict[str, Plan]:
    """Return a plan for each public ``(spark, data_dir)`` function in this package, sorted by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_member = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_member and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                plans_by_name[name] = Plan(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return dict(sorted(plans_by_name.items()))
