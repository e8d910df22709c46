"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from larder.analytics import jobs as analytics
from larder.copurchase import jobs as copurchase
from larder.incremental import jobs as incremental
from larder.layers import jobs as layers
from larder.quality import jobs as quality
from larder.streaming import checkouts, lines, orders, products
from larder.validation import jobs as validation


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


"""Functions of (spark, data_dir, warehouse=None) that return a DataFrame."""

STREAM_JOBS = _get_public_functions(orders, lines, checkouts, products)
"""Functions of (tables, landing) that start a streaming query."""


def get_job_summary(job: Callable) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
