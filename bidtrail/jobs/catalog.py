"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bidtrail.jobs import (
    bids,
    dashboards,
    estimates,
    extracts,
    insights,
    live,
    quality,
    upkeep,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        upkeep,
        extracts,
        bids,
        dashboards,
        quality,
        insights,
        estimates,
        live,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
