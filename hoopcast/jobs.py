"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from hoopcast.plans import (
    exploration,
    forecasts,
    loading,
    matchups,
    preparation,
    profiles,
    quality,
    ratings,
    stages,
    submissions,
    supplied,
    teams,
    tournaments,
    training,
    tuning,
    updates,
)
from hoopcast.streaming import online, predictions, results, standings

JOB_MODULES = (
    loading,
    updates,
    quality,
    exploration,
    teams,
    ratings,
    matchups,
    tournaments,
    preparation,
    training,
    tuning,
    profiles,
    submissions,
    supplied,
    stages,
    forecasts,
    results,
    standings,
    predictions,
    online,
)


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's jobs by name. Every public function it defines is treated as a job."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
