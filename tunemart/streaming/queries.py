"""Streaming queries that process all available input in a data folder and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemart.plans.staging import event_feed
from tunemart.schema import EVENT_STAGING
from tunemart.sources.dataset import read_catalogue, build_scratch_config, stream_events
from tunemart.storage.warehouse import Warehouse
from tunemart.streaming import adverts, ingest, totals, visits


def stream_load_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event log files into staging as they arrive, each line exactly once."""
    config = build_scratch_config(spark, data_dir)
    table = ingest.load_files(
        Warehouse.open(spark, config), event_feed(spark, config)
    ).catch_up()
    return table.read(bookkeeping=True).select(
        "file_path", "line_no", *EVENT_STAGING.columns
    )


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fact rows by joining streamed events to the catalogue."""
    return _run_job_and_read(
        ingest.append_songplays, spark, data_dir, read_catalogue(spark, data_dir)
    )


def stream_dedupe_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plays, regardless of how often or how late they are delivered."""
    return _run_job_and_read(ingest.distinct_plays, spark, data_dir)


def stream_listener_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest level, first and last event times, and running totals."""
    return _run_job_and_read(totals.listener_state, spark, data_dir)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, plays, errors and listening time per hour."""
    return _run_job_and_read(totals.hourly_activity, spark, data_dir)


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs in each 24-hour sliding window."""
    return _run_job_and_read(totals.trending_songs, spark, data_dir)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on gaps of more than 30 minutes."""
    return _run_job_and_read(visits.visits, spark, data_dir)


def stream_advert_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join adverts to the views of the plans page that follow within ten minutes."""
    return _run_job_and_read(adverts.advert_responses, spark, data_dir)


def _run_job_and_read(
    build_job, spark: SparkSession, data_dir: str, *inputs: DataFrame
) -> DataFrame:
    job = build_job(Warehouse.scratch(spark), stream_events(spark, data_dir), *inputs)
    return job.catch_up().read()
