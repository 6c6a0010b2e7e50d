"""Warehouse job entry points. Each reads its paths from a `Config` and returns a report."""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.audits.balance import reconcile_daily_counts
from tunemart.audits.layout import check_file_layout
from tunemart.config import Config
from tunemart.operators.frames import union_all
from tunemart.plans import dimensions
from tunemart.plans.batches import get_pending_batch
from tunemart.plans.daily_plays import DailyPlays
from tunemart.plans.inserts import insert_staged, insert_star_tables
from tunemart.plans.inventory import count_rows, describe_columns, get_table_row_counts
from tunemart.plans.staging import (
    FOLDER_DEPTHS,
    IncrementalLoader,
    ledger_of,
    load_feed,
    load_valid_folders,
    staging_feeds,
)
from tunemart.schema import STAGING_TABLES, STAR_TABLES, WAREHOUSE_TABLES, TableSpec
from tunemart.session import create_literal_df
from tunemart.storage import merge
from tunemart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def reset(spark: SparkSession, config: Config) -> DataFrame:
    """Drop the seven tables if they exist, recreate them empty, and list their columns."""
    warehouse = Warehouse.open(spark, config)
    _recreate_tables(warehouse)
    return describe_columns(warehouse, WAREHOUSE_TABLES)


def load(spark: SparkSession, config: Config, load_id: str | None = None) -> DataFrame:
    """Append all event logs, then all catalogue files, to staging and report record counts.

    Each record becomes exactly one stored or quarantined row, so the raw text is read only once.
    """
    warehouse = Warehouse.open(spark, config)
    feeds = staging_feeds(spark, config)
    load_id = load_id or uuid.uuid4().hex
    for feed in feeds:
        load_feed(warehouse, feed, load_id, config.strict)
    file_counts = union_all(
        _with_table_name(feed.spec, feed.source.file_count()) for feed in feeds
    )
    return (
        count_rows(warehouse, STAGING_TABLES, load_id)
        .join(file_counts, "table_name")
        .selectExpr(
            "step",
            "table_name",
            "files",
            "row_count + rows_rejected AS records",
            "row_count AS rows_loaded",
            "rows_rejected",
        )
    )


def backfill(spark: SparkSession, config: Config) -> DataFrame:
    """Stage unprocessed files atomically per folder; an invalid record fails only its own folder."""
    warehouse = Warehouse.open(spark, config)
    return union_all(
        _with_table_name(feed.spec, load_valid_folders(warehouse, feed, depth))
        for feed, depth in zip(staging_feeds(spark, config), FOLDER_DEPTHS)
    )


def load_new(spark: SparkSession, config: Config) -> DataFrame:
    """Append only unprocessed files to staging."""
    warehouse = Warehouse.open(spark, config)
    for feed in staging_feeds(spark, config):
        IncrementalLoader(warehouse, feed, config.strict).run()
    return get_table_row_counts(warehouse, STAGING_TABLES)


def insert(
    spark: SparkSession,
    config: Config,
    load_id: str | None = None,
    staged: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Load the star tables from `staged` (events, catalogue), defaulting to the staging tables.

    Pass the `load_id` of an interrupted run to resume it. The report covers only that load.
    """
    warehouse = Warehouse.open(spark, config)
    load_id = load_id or uuid.uuid4().hex
    if staged:
        insert_star_tables(warehouse, *staged, load_id, strict=config.strict)
    else:
        insert_staged(warehouse, load_id, strict=config.strict)
    return count_rows(warehouse, STAR_TABLES, load_id).selectExpr(
        "step",
        "table_name",
        "row_count + rows_rejected AS rows_selected",
        "row_count AS rows_inserted",
        "rows_rejected",
    )


def rebuild(spark: SparkSession, config: Config) -> DataFrame:
    """Rebuild the star schema from raw JSON: reset, stage both feeds, and run the five inserts."""
    warehouse = Warehouse.open(spark, config)
    feeds = staging_feeds(spark, config)
    _recreate_tables(warehouse)
    for feed in feeds:
        load_feed(warehouse, feed, strict=config.strict)
    insert_staged(warehouse, strict=config.strict)
    return _get_warehouse_status(warehouse)


def refresh(
    spark: SparkSession, config: Config, arrived_before: Column | None = None
) -> DataFrame:
    """Run the daily incremental load: stage new files and append new rows to the star tables.

    Safe to rerun after an interruption at any point. Adds no load if no new files have arrived.
    """
    warehouse = Warehouse.open(spark, config)
    for feed in staging_feeds(spark, config):
        IncrementalLoader(warehouse, feed, config.strict).run(arrived_before)
    insert_staged(warehouse, strict=config.strict, only_new=True)
    return get_table_row_counts(warehouse, WAREHOUSE_TABLES)


def close_day(spark: SparkSession, config: Config, day: date) -> DataFrame:
    """Merge a completed day's data into current_users, current_songs and daily_plays.

    Each table processes every row delivered up to that day exactly once, including late rows
    staged after their own day was closed. A rerun only completes unfinished work.
    """
    warehouse = Warehouse.open(spark, config)
    events, catalogue = (warehouse.table(spec.name) for spec in STAGING_TABLES)
    users = dimensions.create_current_users_table(warehouse)
    songs = dimensions.create_current_songs_table(warehouse)
    daily_plays = DailyPlays(warehouse)
    dimensions.merge_users(users, get_pending_batch(day, events, users.load_ids()))
    dimensions.merge_songs(songs, get_pending_batch(day, catalogue, songs.load_ids()))
    daily_plays.refresh(get_pending_batch(day, events, daily_plays.batch_ids()))
    return get_table_row_counts(
        warehouse, [users.spec, songs.spec, daily_plays.summary.spec]
    )


def compact(spark: SparkSession, config: Config) -> DataFrame:
    """Compact fragmented star table partitions into a few sorted files, then check the layout."""
    warehouse = Warehouse.open(spark, config)
    tables = [warehouse.table(spec.name) for spec in STAR_TABLES]
    for table in tables:
        log.info("compacting %s", table.spec.name)
        merge.compact(table)
    return union_all(check_file_layout(table) for table in tables)


def reconcile(spark: SparkSession, config: Config) -> DataFrame:
    """Reconcile daily row counts in the fact and time tables against staging."""
    warehouse = Warehouse.open(spark, config)
    staged = (warehouse.table(spec.name).read() for spec in STAGING_TABLES)
    return reconcile_daily_counts(warehouse, *staged)


def unused(spark: SparkSession, config: Config) -> DataFrame:
    """List orphaned folders and files that no table or running load needs and can be deleted."""
    paths = Warehouse.open(spark, config).unused_paths()
    return create_literal_df(spark, ({"path": path} for path in paths), "path string")


def status(spark: SparkSession, config: Config) -> DataFrame:
    """Report stored, rejected, matched and distinct key counts for the seven tables."""
    return _get_warehouse_status(Warehouse.open(spark, config))


def _get_warehouse_status(warehouse: Warehouse) -> DataFrame:
    return count_rows(warehouse, WAREHOUSE_TABLES).drop("step")


def _recreate_tables(warehouse: Warehouse) -> None:
    """Recreate the tables and drop the file ledgers, which would otherwise refer to deleted rows."""
    log.info("resetting the warehouse at %s", warehouse.folder)
    for spec in (*map(ledger_of, STAGING_TABLES), *WAREHOUSE_TABLES):
        warehouse.table(spec.name).drop()
    for spec in WAREHOUSE_TABLES:
        warehouse.create(spec)


def _with_table_name(spec: TableSpec, report: DataFrame) -> DataFrame:
    return report.select(F.lit(spec.name).alias("table_name"), "*")
