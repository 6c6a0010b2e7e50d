"""Shared event log definitions for plays, song keys, the paid tier and errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The page value that identifies a play, and the sentinel user ID for signed-out events.
PLAY_PAGE = "NextSong"
UNKNOWN_USER = -1

SONG_KEY_COLUMNS = ("artist", "song")


def is_play() -> Column:
    return F.col("page") == PLAY_PAGE


def is_paid() -> Column:
    return F.col("level") == "paid"


def is_error() -> Column:
    return F.col("status") >= 400


def user_or_unknown() -> Column:
    return F.coalesce("user_id", F.lit(UNKNOWN_USER)).alias("user_id")


def known_user_or_null() -> Column:
    """Return a fact row's user_id, replacing the `UNKNOWN_USER` sentinel with null."""
    return F.nullif("user_id", F.lit(UNKNOWN_USER))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum as a bigint, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value).cast("bigint"), F.lit(0))


def sum_play_seconds() -> Column:
    """Sum the duration of a group's play events, in seconds."""
    return sum_or_zero(F.when(is_play(), F.col("length").cast("bigint"))).alias(
        "song_seconds"
    )


def count_plays_and_listeners() -> tuple[Column, Column]:
    """Return the play count and distinct listener count aggregates for a group of plays."""
    return F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")


def filter_not_null(events: DataFrame, *columns: str) -> DataFrame:
    """Drop events with a null in any of `columns`. Unlike `dropna`, this is pushed down to the scan."""
    return events.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true"
    )


def plays(events: DataFrame, *columns: str) -> DataFrame:
    """Return play events with no nulls in `columns`."""
    return filter_not_null(events.filter(is_play()), *columns)
