"""Job definitions. Each job is a function of ``(spark, data_dir)`` that reads stored tables and returns its main result.

Jobs that also write reports or fitted models take an ``output_dir``, which defaults to a new directory in the shared
scratch space. Where a job's result can be expressed in SQL, an adjacent ``<job>.sql`` holds the equivalent DuckDB
query, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameters are ``(spark, data_dir)``, by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def all_jobs() -> dict[str, Job]:
    """Return every job in this package, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        jobs |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to running the job with default parameters, or ``None`` if there is none.

    Each ``{{ name }}`` placeholder is replaced with the shared common table expressions in ``views/<name>.sql``.
    """
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    views_dir = Path(__file__).with_name("views")
    if not sql_path.exists():
        return None
    return re.sub(
        r"\{\{ (\w+) \}\}",
        lambda match: (views_dir / f"{match[1]}.sql").read_text().strip(),
        sql_path.read_text(),
    )
