"""Discovery of the library's jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "audits",
    "basket",
    "catalog",
    "customers",
    "demand",
    "estimates",
    "impact",
    "models",
    "plans",
    "products",
    "program",
    "stores",
    "streaming",
    "supply",
)


def available_jobs() -> dict[str, Job]:
    """Return the functions in the job packages that require only `spark` and `data_dir`."""
    packages = (importlib.import_module(f"dayzero.{name}") for name in JOB_PACKAGES)
    return {
        name: function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]
