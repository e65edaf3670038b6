"""Registry of jobs that run on a data directory, and the reference SQL for their results."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("roadbeat.plans", "roadbeat.streaming")
_SHARED_VIEWS_PATH = Path(__file__).with_name("shared_views.sql")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` in the catalog under its own name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for name in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(name).__path__, f"{name}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


def get_expected_sql(function: Job) -> str | None:
    """Return the DuckDB query for a job's expected result, or None if it has no SQL equivalent.

    The query is read from ``<job>.sql`` next to the job's module and prefixed with
    ``shared_views.sql``.
    """
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return (
        prepend_shared_views(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def prepend_shared_views(query: str) -> str:
    """Prepend the shared view definitions to a DuckDB query."""
    return f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"
