"""Registry of named queries, used by the CLI and by tools that run every query."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hazardgrid.plans import (
    fleets,
    history,
    insurers,
    learning,
    locations,
    maps,
    publishing,
    records,
    stages,
    statistics,
    streams,
)

QUERY_MODULES = (
    publishing,
    locations,
    stages,
    records,
    maps,
    history,
    statistics,
    fleets,
    insurers,
    learning,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
