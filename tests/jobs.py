"""Name-based discovery of jobs that have a reference SQL query."""

import importlib.util
import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame

from eddyline.cli import JOBS


def expected_sql(job_name: str) -> str | None:
    """Return the reference SQL for a job's expected result, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def has_parameter(job_name: str, parameter: str) -> bool:
    """Return whether the job's signature includes ``parameter``."""
    return parameter in inspect.signature(JOBS[job_name]).parameters


JOBS_WITH_SQL = [name for name in JOBS if expected_sql(name)]


def run_concurrently(
    request, test_func: Callable, run_job: Callable[[str], DataFrame]
) -> dict[str, Future]:
    """Call ``run_job`` for each job name collected for ``test_func`` and return futures by name.

    On small inputs a job mostly waits for the scheduler, so running several at once saves time.
    """
    items = (item for item in request.session.items if item.function is test_func)
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(lambda job_name: run_job(job_name).toArrow(), name)
            for name in (item.callspec.params["name"] for item in items)
        }
