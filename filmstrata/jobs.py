"""Discovery of the jobs that run on a folder of extracts."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "layers.queries",
    "layers.steps",
    "plans.queries",
    "quality.queries",
    "marts.queries",
    "incremental.queries",
    "streaming.queries",
    "graph.queries",
    "sketches.queries",
    "learning.queries",
)


def _is_job(function: Callable) -> bool:
    return not function.__name__.startswith("_") and list(
        inspect.signature(function).parameters
    ) == ["spark", "folder"]


def find_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a public ``(spark, folder)`` function defined in one of ``_MODULES``."""
    return {
        name: function
        for module in (import_module(f"filmstrata.{name}") for name in _MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }
