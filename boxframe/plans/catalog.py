"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from boxframe import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in this package, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return collect_module_jobs(
        *(importlib.import_module(info.name) for info in module_infos)
    )


def collect_module_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
