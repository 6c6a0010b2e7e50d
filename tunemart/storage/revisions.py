"""Merge-on-read helpers that resolve appended rows to the latest revision of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.schema import TableSpec


def is_latest_sql(spec: TableSpec) -> str:
    key_cols = ", ".join(spec.revised_by)
    return f"row_number() OVER (PARTITION BY {key_cols} ORDER BY revision DESC) = 1"


def get_latest_revisions(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest revision or tombstone per key. No-op for tables without a revision key."""
    if not spec.revised_by:
        return df
    flagged_df = df.withColumn("is_latest", F.expr(is_latest_sql(spec)))
    return flagged_df.filter("is_latest").drop("is_latest")


def get_current_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest rows, excluding tombstones. `df` must include all revisions of its keys."""
    return (
        get_latest_revisions(df, spec).filter("NOT is_removed")
        if spec.revised_by
        else df
    )
