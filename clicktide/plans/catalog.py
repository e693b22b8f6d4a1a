"""Discovery and lookup of built-in jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicktide import plans

Job = Callable[[SparkSession, str], DataFrame]


def _discover_public_functions() -> dict[str, Callable]:
    functions = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name not in ("catalog", "inputs"):
            module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    functions[name] = function
    return dict(sorted(functions.items()))


def jobs() -> dict[str, Job]:
    """Return the jobs that take ``(spark, tables)`` and produce a DataFrame, keyed by name."""

    def is_archive_job(function: Callable) -> bool:
        signature = inspect.signature(function)
        takes_tables = list(signature.parameters)[:2] == ["spark", "tables"]
        return takes_tables and signature.return_annotation is DataFrame

    return {
        name: job
        for name, job in _discover_public_functions().items()
        if is_archive_job(job)
    }


def live_jobs() -> dict[str, Callable]:
    """Return the functions that build a streaming job or a tuple of concurrent jobs."""
    functions = _discover_public_functions().items()
    return {
        name.removesuffix("_live"): f for name, f in functions if name.endswith("_live")
    }
