"""Scratch storage under the cluster's `spark.checkpoint.dir`, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tunemart.storage.paths import SharedPath, TemporaryFolder

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return a directory shared by all executors. Only local mode may fall back to local disk."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tunemart-"))
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the application or enclosing scope ends."""
    return f"{_scope_folder.get() or _get_application_temp_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Required for long-running jobs."""
    folder = TemporaryFolder(_get_application_temp_folder(spark), "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Evaluate `df` once by writing it to a scratch table, and return that table.

    This truncates the lineage, keeps generated ids stable, and gives the optimizer accurate size
    statistics for planning downstream joins.
    """
    spark = df.sparkSession
    location = scratch_location(spark, label)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def _get_application_temp_folder(spark: SparkSession) -> TemporaryFolder:
    root = shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(
            SharedPath(spark, root), "tunemart"
        )
        _application_folders[cache_key].remove_at_exit()
    return _application_folders[cache_key]
