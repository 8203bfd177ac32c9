"""Catalog of all jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from bugmart import plans

# Reports published after each load, unless other jobs are requested.
STANDARD_REPORTS = (
    "kpi_scorecard",
    "dashboard_general_activity",
    "dashboard_product_quality",
    "dashboard_developer_performance",
    "dashboard_functional_analysis",
    "dashboard_environment",
    "top_developer",
    "top_os",
    "top_category",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find this package's public functions whose first parameters are ``spark, data_dir``."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and parameters[:2] == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs
