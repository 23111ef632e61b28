"""Catalogue of jobs keyed by name and grouped by defining module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airledger.plans import (
    alerting,
    audits,
    dashboard,
    feeds,
    history,
    ingest,
    learning,
    lifecycle,
    readings,
    recovery,
    registry,
    sensors,
    serving,
    stations,
)

_JOB_MODULES = (
    readings,
    ingest,
    feeds,
    recovery,
    history,
    lifecycle,
    registry,
    serving,
    dashboard,
    audits,
    alerting,
    stations,
    sensors,
    learning,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
