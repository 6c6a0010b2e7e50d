"""Readers for a data directory: a warehouse, or an export with one `<table>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemart.config import Config
from tunemart.schema import EVENT_STAGING, LOAD_DATE, SONG_STAGING, TableSpec, to_ddl
from tunemart.sources.raw import stream_path, stream_reader
from tunemart.storage.scratch import scratch_location
from tunemart.storage.warehouse import Warehouse


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged events, including their load date."""
    return _read_staging_table(spark, data_dir, EVENT_STAGING)


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged catalogue records, including their load date."""
    return _read_staging_table(spark, data_dir, SONG_STAGING)


def read_staging(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read both staging tables and return (events, catalogue)."""
    return read_events(spark, data_dir), read_catalogue(spark, data_dir)


def stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an export's events as a stream that also picks up newly added files."""
    reader = stream_reader(spark).schema(to_ddl((*EVENT_STAGING.fields, LOAD_DATE)))
    return reader.parquet(stream_path(f"{data_dir}/{EVENT_STAGING.name}.parquet"))


def build_scratch_config(spark: SparkSession, data_dir: str) -> Config:
    """Build a config for loading an export's raw archives into a new scratch warehouse."""
    return Config(
        warehouse=scratch_location(spark, "warehouse"),
        log_data=f"{data_dir}/log_lines.parquet",
        log_paths=f"{data_dir}/log_paths.parquet",
        song_data=f"{data_dir}/song_files.parquet",
    )


def _read_staging_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    table = Warehouse(spark, data_dir).table(spec.name)
    if table.exists():
        return table.read(bookkeeping=True).select(*spec.columns, LOAD_DATE.name)
    reader = spark.read.schema(to_ddl((*spec.fields, LOAD_DATE)))
    return reader.parquet(f"{data_dir}/{spec.name}.parquet")
