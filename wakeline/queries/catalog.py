"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wakeline.queries import (
    capture,
    export_checks,
    feed,
    history,
    log,
    mirror,
    mirror_checks,
    reports,
    source,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = (source, capture, log, mirror, streams)
_ANALYSIS_PACKAGES = (export_checks, feed, mirror_checks, history, reports)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query packages, keyed by name."""
    return {
        name: function
        for package in (*_JOB_PACKAGES, *_ANALYSIS_PACKAGES)
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
