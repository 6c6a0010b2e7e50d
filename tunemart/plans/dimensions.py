"""Deduplicated tables with one row per key, built from full history or upserted incrementally.

Each key's row is selected as the maximum of a struct rather than the first row of a window. This
allows map-side partial aggregation, so a key with a third of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import filter_not_null
from tunemart.operators.constraints import is_valid
from tunemart.operators.frames import union_all
from tunemart.plans.batches import Batch, get_pending_batch
from tunemart.plans.star import select_artists, select_songs, select_time, select_users
from tunemart.schema import ARTISTS, EVENT_STAGING, SONGS, TIMESTAMP, USERS, Field
from tunemart.storage.merge import merge, shard_by
from tunemart.storage.table import StoredTable
from tunemart.storage.warehouse import Warehouse

CURRENT_USERS = "current_users"
CURRENT_SONGS = "current_songs"
CLEAN_EVENTS = EVENT_STAGING.extended(
    "clean_events",
    Field("first_load_date", "date"),
    Field("copies", "bigint"),
    bookkeeping=(),
)

# The columns that determine a key's current row, in order of precedence.
_USER_PRECEDENCE = ("last_ts", "level", "last_name", "first_name", "gender")
_SONG_PRECEDENCE = ("last_load_date", "title", "artist_id", "year", "duration")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return each distinct event with its first load date and number of occurrences."""
    return events.groupBy(*EVENT_STAGING.columns).agg(
        F.min("load_date").alias("first_load_date"), F.count("*").alias("copies")
    )


def deduplicate_time(events: DataFrame) -> DataFrame:
    """Return one time dimension row per timestamp, so that joins cannot fan out fact rows."""
    timestamps = (
        filter_not_null(events, "ts")
        .groupBy("ts")
        .agg(F.count("*").alias("source_rows"))
    )
    return select_time(timestamps, "source_rows")


def get_latest_users(events: DataFrame) -> DataFrame:
    """Return each user's attributes as of their latest valid play."""
    latest = (
        _user_versions(events)
        .groupBy("user_id")
        .agg(
            F.max(F.struct(*_USER_PRECEDENCE)).alias("winner"),
            F.sum("plays").alias("source_rows"),
        )
    )
    return latest.select("*", "winner.*").select(*USERS.columns, "source_rows")


def get_latest_songs(catalogue: DataFrame) -> DataFrame:
    """Return the latest valid catalogue record for each song."""
    return _reduce_songs(_song_versions(catalogue).filter(is_valid(SONGS)))


def deduplicate_artists(catalogue: DataFrame) -> DataFrame:
    """Return each artist's most frequent version, breaking ties in ascending order, nulls last."""
    attributes = ARTISTS.columns[1:]
    versions = (
        select_artists(catalogue)
        .filter(is_valid(ARTISTS))
        .groupBy(*ARTISTS.columns)
        .count()
    )
    tie_breakers = [
        expr for name in attributes for expr in (F.col(name).isNull(), name)
    ]
    most_frequent = versions.groupBy("artist_id").agg(
        F.min(F.struct(-F.col("count"), *tie_breakers)).alias("winner"),
        F.sum("count").alias("source_rows"),
        F.count("*").alias("versions"),
    )
    selected_columns = (f"winner.{name}" for name in attributes)
    return most_frequent.select(
        "artist_id", *selected_columns, "source_rows", "versions"
    )


def create_current_users_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.create(
        USERS.extended(
            CURRENT_USERS,
            Field("last_ts", TIMESTAMP),
            Field("inserted_month", "date"),
            Field("updated_month", "date"),
            section_by=shard_by("user_id", warehouse.shards),
        )
    )


def create_current_songs_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.create(
        SONGS.extended(
            CURRENT_SONGS,
            Field("first_load_date", "date"),
            Field("last_load_date", "date"),
            section_by=shard_by("song_id", warehouse.shards),
        )
    )


def merge_users(table: StoredTable, batch: Batch) -> None:
    """Upsert a batch of events into `current_users`. Late plays never overwrite newer values."""
    audit_columns = dict.fromkeys(
        ["inserted_month", "updated_month"], F.lit(batch.day.replace(day=1))
    )
    changes = _user_versions(batch.rows).drop("plays").withColumns(audit_columns)
    invalid_df = select_users(batch.rows, F.col("ts").alias("last_ts")).filter(
        ~is_valid(USERS)
    )
    _merge_versions(table, changes, invalid_df, _reduce_users, batch.load_id)


def merge_songs(table: StoredTable, batch: Batch) -> None:
    """Upsert a catalogue batch into `current_songs`. Corrections overwrite all values."""
    versions = _song_versions(batch.rows)
    is_valid_song = is_valid(SONGS)
    changes = versions.filter(is_valid_song)
    invalid_df = versions.filter(~is_valid_song)
    _merge_versions(table, changes, invalid_df, _reduce_songs, batch.load_id)


def get_current_users(table: StoredTable, staging: StoredTable) -> DataFrame:
    """Return `current_users` with all staged events applied, reading only the unprocessed ones."""
    pending = _user_versions(
        get_pending_batch(date.max, staging, table.load_ids()).rows
    )
    return _reduce_users(union_all([table.read(), pending])).select(*USERS.columns)


def get_current_songs(table: StoredTable, staging: StoredTable) -> DataFrame:
    """Return `current_songs` with all staged catalogue records applied."""
    pending = get_latest_songs(
        get_pending_batch(date.max, staging, table.load_ids()).rows
    )
    return _reduce_songs(union_all([table.read(), pending]))


def _merge_versions(
    table: StoredTable,
    changes: DataFrame,
    invalid_df: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    load_id: str,
) -> None:
    """Upsert `changes`. Invalid rows bypass the merge and are quarantined in the same write."""

    def combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return union_all([deduplicate(union_all([existing, updates])), invalid_df])

    merge(table, changes, combine, load_id)


def _user_versions(events: DataFrame) -> DataFrame:
    """Return each distinct valid version of a user, with its play count and latest play timestamp.

    Unlike the maximum of a struct, this aggregation needs no sort, and it leaves few rows per user.
    """
    return (
        select_users(events, "ts")
        .filter(is_valid(USERS))
        .groupBy(*USERS.columns)
        .agg(F.max("ts").alias("last_ts"), F.count("*").alias("plays"))
    )


def _reduce_users(versions: DataFrame) -> DataFrame:
    earliest_batch_first = -F.unix_date("updated_month")
    latest = versions.groupBy("user_id").agg(
        F.max(F.struct(*_USER_PRECEDENCE, earliest_batch_first, "updated_month")).alias(
            "winner"
        ),
        F.min("inserted_month").alias("inserted_month"),
    )
    return latest.select("*", "winner.*").select(
        *USERS.columns, "last_ts", "inserted_month", "updated_month"
    )


def _song_versions(catalogue: DataFrame) -> DataFrame:
    load_date = F.col("load_date")
    return select_songs(
        catalogue, load_date.alias("first_load_date"), load_date.alias("last_load_date")
    )


def _reduce_songs(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("song_id").agg(
        F.max(F.struct(*_SONG_PRECEDENCE)).alias("winner"),
        F.min("first_load_date").alias("first_load_date"),
    )
    return latest.select("*", "winner.*").select(
        *SONGS.columns, "first_load_date", "last_load_date"
    )
