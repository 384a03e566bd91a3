"""Discovers jobs: the public functions in `deskpulse.plans` and `deskpulse.streaming` that take ``(spark, source)``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from deskpulse import plans, streaming

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by business area."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job_in_module(module, member)
    }


def _is_job_in_module(module: ModuleType, member: object) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module.__name__
        or member.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )
