"""Streaming aggregations. Spark holds the state, and each micro-batch writes the updated totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import (
    SONG_KEY_COLUMNS,
    filter_not_null,
    is_error,
    is_play,
    plays,
    sum_play_seconds,
)
from tunemart.operators.frames import union_all
from tunemart.operators.ranking import top_n_per_group
from tunemart.schema import TIMESTAMP, Field, TableSpec, counter_fields, text
from tunemart.storage.merge import merge, revise, shard_by, upsert
from tunemart.storage.table import StoredTable
from tunemart.storage.warehouse import Warehouse
from tunemart.streaming.runner import StreamJob

HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    (
        Field("hour_start", TIMESTAMP),
        *counter_fields("requests", "anonymous", "errors", "plays", "song_seconds"),
    ),
    primary_key="hour_start",
    section_by="trunc(date(hour_start), 'month')",
)

TRENDING_SONGS = TableSpec(
    "trending_songs",
    (
        Field("period_start", TIMESTAMP),
        Field("place", "int"),
        text("artist"),
        text("song"),
        *counter_fields("plays"),
    ),
    section_by="trunc(date(period_start), 'month')",
)


def listener_state(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Build a job that maintains one row of current state per user.

    A late event increments the counts, but never overwrites a newer level.
    """
    spec = TableSpec(
        "listener_state",
        (
            Field("user_id", "bigint"),
            text("level"),
            Field("first_seen", TIMESTAMP),
            Field("last_seen", TIMESTAMP),
            *counter_fields("event_rows", "plays"),
        ),
        primary_key="user_id",
        sort_by=("user_id",),
        section_by=shard_by("user_id", warehouse.shards),
        revised_by=("user_id",),
    )
    timestamped_level = F.when(F.col("level").isNotNull(), F.struct("ts", "level"))
    users_df = (
        filter_not_null(events, "user_id", "ts")
        .groupBy("user_id")
        .agg(
            F.max(timestamped_level)["level"].alias("level"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.count("*").alias("event_rows"),
            F.count_if(is_play()).alias("plays"),
        )
    )
    return _build_upsert_job(users_df, warehouse.create(spec), revise)


def hourly_activity(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Build a job that aggregates requests, errors, plays and listening time by event-time hour."""
    hourly_df = (
        filter_not_null(events, "ts")
        .groupBy(F.window("ts", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("user_id").isNull()).alias("anonymous"),
            F.count_if(is_error()).alias("errors"),
            F.count_if(is_play()).alias("plays"),
            sum_play_seconds(),
        )
    )
    return _build_upsert_job(hourly_df, warehouse.create(HOURLY_ACTIVITY), upsert)


def trending_songs(
    warehouse: Warehouse, events: DataFrame, size: int = 10
) -> StreamJob:
    """Build a job that ranks the most played songs in 24-hour windows sliding every six hours.

    Counts only increase, so a window's new top songs must come from its previous top songs or those
    whose counts just changed. A micro-batch never has to re-rank a whole window.
    """
    table = warehouse.create(TRENDING_SONGS)
    period_start = F.window("ts", "24 hours", "6 hours")["start"].alias("period_start")
    plays_df = plays(events, "ts", *SONG_KEY_COLUMNS)
    counts_df = plays_df.groupBy(period_start, *SONG_KEY_COLUMNS).agg(
        F.count("*").alias("plays")
    )

    def get_top_songs(df: DataFrame) -> DataFrame:
        return top_n_per_group(
            df, ["period_start"], [F.desc("plays"), *SONG_KEY_COLUMNS], size
        )

    def merge_top_songs(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        candidates = union_all([existing_df, updates_df]).groupBy(
            "period_start", *SONG_KEY_COLUMNS
        )
        return get_top_songs(candidates.agg(F.max("plays").alias("plays")))

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        merge(table, get_top_songs(batch_df), merge_top_songs)

    return StreamJob("totals", counts_df, table, process_batch, "update")


def _build_upsert_job(
    totals_df: DataFrame,
    table: StoredTable,
    upsert_fn: Callable[[StoredTable, DataFrame], None],
) -> StreamJob:
    """Build an idempotent job that upserts the updated totals from each micro-batch."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        upsert_fn(table, batch_df)

    return StreamJob("totals", totals_df, table, process_batch, "update")
