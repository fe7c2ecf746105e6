"""Discovery of the built-in jobs."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from chartlake import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `chartlake.plans` whose first parameters are `spark` and `data_dir`, by name."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
