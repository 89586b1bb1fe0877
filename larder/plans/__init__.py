"""Table-level jobs: each reads a table root and returns one result DataFrame.

Every public job has the signature ``job(spark, root) -> DataFrame``.  Where a job
has an exact SQL statement of its result, a ``<job>.sql`` file sits beside this
package; the test suite runs it in DuckDB over the same tables and compares.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

_MODULES = ("reports", "stock", "expiry", "catalog", "matching", "maintenance", "orders", "history", "publish")


def all_jobs() -> dict[str, Callable]:
    """Every job of every plan module, by name."""
    jobs: dict[str, Callable] = {}
    for mod_name in _MODULES:
        try:
            mod = importlib.import_module(f"larder.plans.{mod_name}")
        except ModuleNotFoundError as err:
            if err.name == f"larder.plans.{mod_name}":
                continue
            raise
        for name, fn in vars(mod).items():
            if inspect.isfunction(fn) and fn.__module__ == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "root"]:
                    jobs[name] = fn
    return jobs
