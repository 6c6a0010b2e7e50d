"""SparkSession setup. These settings affect only performance, never results."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying any `SQL_DEFAULTS` not set by the cluster or caller."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_literal_df(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of metadata rows.

    Unlike `createDataFrame`, this does not start a Python worker.
    """
    rows_json = F.lit(json.dumps(list(rows), default=str))
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(F.from_json(rows_json, f"array<struct<{schema}>>"))
    )
