"""Catalog of all queries, keyed by name."""

import inspect

from ledgerwood.queries import (
    encoding,
    enrichment,
    ingest,
    log_health,
    monitoring,
    raw_data,
    registry,
    runs,
    scoring,
    snapshots,
    streams,
    training,
)
from ledgerwood.queries.empty import Query

AREAS = (
    raw_data,
    encoding,
    ingest,
    snapshots,
    enrichment,
    log_health,
    training,
    registry,
    scoring,
    monitoring,
    runs,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in AREAS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
