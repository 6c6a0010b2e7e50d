"""Entry points for running approximate queries against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.estimates import listeners, sketches
from tunemart.schema import EVENT_STAGING
from tunemart.sources.dataset import read_events
from tunemart.storage.warehouse import Warehouse


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listeners per artist."""
    return sketches.estimate_artist_listeners(read_events(spark, data_dir))


def approx_period_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily, weekly and monthly listeners."""
    table = Warehouse.scratch(spark).create(sketches.LISTENER_SKETCHES)
    table.append(sketches.build_daily_sketches(read_events(spark, data_dir)))
    return sketches.estimate_period_listeners(table.read())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of session duration for each month."""
    return sketches.estimate_session_quantiles(read_events(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter songs that account for a large share of all plays."""
    return sketches.find_heavy_hitter_songs(read_events(spark, data_dir))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with similar sets of played songs."""
    return listeners.find_similar_users(read_events(spark, data_dir))


def sample_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all events for a 10% user sample in a scratch warehouse and return per-user counts."""
    table = Warehouse.scratch(spark).create(EVENT_STAGING)
    table.append(listeners.sample_events_by_user(read_events(spark, data_dir)))
    return (
        table.read()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("event_rows"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )
