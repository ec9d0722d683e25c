"""Registry of built-in jobs, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyfold.plans import (
    aggregates,
    audience,
    backfill,
    fields,
    geo,
    ingest,
    places,
    rollups,
    schemas,
    service,
    store,
    streams,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    service,
    backfill,
    ingest,
    fields,
    schemas,
    geo,
    rollups,
    aggregates,
    streams,
    store,
    audience,
    places,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions whose first parameters are ``(spark, data_dir)``, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def writes_tables(job: Job) -> bool:
    return "output" in inspect.signature(job).parameters


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
