"""Registry of the jobs in ``shelfwatch.plans``, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfwatch.plans import (
    admission,
    alerts,
    capture,
    dead_letters,
    ingest,
    monitoring,
    planning,
    reconciliation,
    sales,
    staging,
    stock,
)

JOB_MODULES = (
    capture,
    ingest,
    alerts,
    monitoring,
    dead_letters,
    staging,
    admission,
    stock,
    reconciliation,
    sales,
    planning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
