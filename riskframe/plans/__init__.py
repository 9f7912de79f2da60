"""Predefined jobs that run on a directory of the lender's Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write models or tables, such
as the wide table behind a long-format result, also take an ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. Any remaining arguments configure the job.

``sql/`` contains independent DuckDB reference queries used to test the deterministic jobs.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map the name of every job in this package to its function."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def get_reference_queries() -> dict[str, str]:
    """Map job names to SQL that computes the same result from views named after the tables."""
    scripts = sorted(
        (files(__name__) / "sql").iterdir(), key=lambda script: script.name
    )
    return {script.name.removesuffix(".sql"): script.read_text() for script in scripts}
