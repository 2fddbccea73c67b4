"""Predefined queries over a dataset directory (see `sunwake.sources.dataset`), grouped by topic.

Each query is a function of ``(spark, data_dir)`` that passes the dataset's tables to operators and jobs. Queries
that write use a new store under ``spark.checkpoint.dir`` and never modify the dataset. Where a query can be
expressed in SQL, the statement is stored next to it in a file of the same name; see `sunwake.plans.statements`.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each topic's ``queries`` module, keyed by name."""
    topics = [topic.name for topic in pkgutil.iter_modules(__path__) if topic.ispkg]
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{topic}.queries") for topic in topics
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
