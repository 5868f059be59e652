"""Registry of the named queries available to the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from recallmill.queries import (
    durations,
    exploring,
    identity,
    incidents,
    incremental,
    ingest,
    live,
    models,
    publishing,
    quality,
    summaries,
    wording,
)

QUERY_MODULES = (
    ingest,
    quality,
    publishing,
    summaries,
    incidents,
    durations,
    exploring,
    identity,
    wording,
    models,
    incremental,
    live,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
