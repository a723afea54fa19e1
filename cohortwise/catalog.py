"""Job discovery and introspection."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortwise import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the batch and streaming jobs by name. A job is a public function taking ``(spark, data_dir, ...)``."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
        if module.name != "inputs" and not module.name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_description(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def writes_tables(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def get_default_options(job: Job) -> dict[str, int | float]:
    """Return the job's numeric options, such as ``k``, with their default values."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if isinstance(param.default, int | float)
    }
