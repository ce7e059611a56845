"""Job discovery. A job is a public function in ``plans`` or ``streaming`` that takes a session and one input."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from duebook import plans, streaming

Job = Callable[..., DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name."""
    return {
        name: func
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(func)
    }


def get_input_name(job: Job) -> str:
    """Return the name of the job's input parameter. For most jobs this is ``source``, the ledger location."""
    return list(inspect.signature(job).parameters)[1]


def _is_job(func: Job) -> bool:
    signature = inspect.signature(func)
    positional_names = [
        name
        for name, param in signature.parameters.items()
        if param.kind is param.POSITIONAL_OR_KEYWORD
    ]
    return (
        positional_names[:-1] == ["spark"]
        and signature.return_annotation == "DataFrame"
    )
