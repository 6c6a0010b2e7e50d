"""Streaming entry points.

Each processes the available input and stops, unless given a trigger interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tunemart.config import Config
from tunemart.plans.inventory import get_table_row_counts
from tunemart.plans.staging import event_feed, staging_feeds
from tunemart.schema import SONG_STAGING
from tunemart.storage.warehouse import Warehouse
from tunemart.streaming import adverts, ingest, totals, visits
from tunemart.streaming.runner import StreamJob, run_concurrently


def _build_songplays_job(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    return ingest.append_songplays(
        warehouse, events, warehouse.table(SONG_STAGING.name).read()
    )


# Job builders for the tables that can be maintained from the event stream.
LIVE_TABLES = {
    "songplays": _build_songplays_job,
    "distinct_plays": ingest.distinct_plays,
    "listener_state": totals.listener_state,
    "hourly_activity": totals.hourly_activity,
    "trending_songs": totals.trending_songs,
    "visits": visits.visits,
    "advert_responses": adverts.advert_responses,
}


def follow(
    spark: SparkSession, config: Config, interval: str | None = None
) -> DataFrame:
    """Stream raw files into staging as they arrive."""
    warehouse = Warehouse.open(spark, config)
    feeds = staging_feeds(spark, config)
    jobs = [ingest.load_files(warehouse, feed, config.strict) for feed in feeds]
    return _run_streams(warehouse, jobs, interval)


def keep_live(
    spark: SparkSession,
    config: Config,
    tables: Sequence[str],
    interval: str | None = None,
) -> DataFrame:
    """Update the given live tables from the valid records in the raw event logs."""
    warehouse = Warehouse.open(spark, config)
    events = event_feed(spark, config).stream_good_rows()
    return _run_streams(
        warehouse, [LIVE_TABLES[name](warehouse, events) for name in tables], interval
    )


def _run_streams(
    warehouse: Warehouse, jobs: Sequence[StreamJob], interval: str | None
) -> DataFrame:
    run_concurrently(jobs, interval)
    return get_table_row_counts(warehouse, [job.table.spec for job in jobs])
