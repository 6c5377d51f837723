"""Discover the built-in jobs and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from landfall import plans


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map each job's name to its function."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.ispkg:
            module = importlib.import_module(
                f"{plans.__name__}.{module_info.name}.jobs"
            )
            for name, job in inspect.getmembers(module, inspect.isfunction):
                if job.__module__ == module.__name__ and not name.startswith("_"):
                    jobs[name] = job
    return jobs
