"""Registry of queries by name, built from the public functions of each `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunemart.audits import queries as audits
from tunemart.discovery import queries as discovery
from tunemart.estimates import queries as estimates
from tunemart.matching import queries as matching
from tunemart.models import queries as models
from tunemart.plans import queries as plans
from tunemart.reports import queries as reports
from tunemart.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plans,
        audits,
        reports,
        matching,
        discovery,
        estimates,
        models,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
