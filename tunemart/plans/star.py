"""Transformations from staging to the five star tables, applied before row validation.

Rows are not deduplicated here. A user appears once per play, an artist once per catalogue record
and a timestamp once per event; see `tunemart.plans.dimensions` for the deduplicated versions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.calendar import month_name, week_of_year, weekday_name
from tunemart.functions.events import SONG_KEY_COLUMNS, plays, user_or_unknown
from tunemart.operators.constraints import is_valid
from tunemart.operators.joins import versioned_lookup_join
from tunemart.operators.shorthand import NO_DICTIONARY_ENCODING, DictionaryEncoding
from tunemart.schema import (
    ARTISTS,
    EVENT_STAGING,
    SONG_STAGING,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    TableSpec,
)

# String columns copied from events to facts. In each, a few values account for most rows.
FACT_TEXT_COLUMNS = ("level", "location", "user_agent")


def key_by_song(catalogue: DataFrame, *columns: Column | str) -> DataFrame:
    """Select catalogue columns along with the join key used by events: (artist, song)."""
    return catalogue.select(
        F.col("artist_name").alias("artist"), F.col("title").alias("song"), *columns
    )


def select_song_ids(catalogue: DataFrame) -> DataFrame:
    """Return the lookup from (artist, song) to song_id and artist_id."""
    return key_by_song(catalogue, "song_id", "artist_id")


def fact_columns() -> list[Column | str]:
    """Return the fact columns to select from events enriched with song_id and artist_id."""
    return [F.col("ts").alias("start_time"), user_or_unknown(), *SONGPLAYS.columns[3:]]


def select_songplays(
    events: DataFrame,
    catalogue: DataFrame,
    shorthand: DictionaryEncoding = NO_DICTIONARY_ENCODING,
) -> DataFrame:
    """Left join events of all page types to the catalogue: one row per match, or one with null ids."""
    joined_df = versioned_lookup_join(
        shorthand.shorten(events), select_song_ids(catalogue), SONG_KEY_COLUMNS
    )
    return shorthand.expand(joined_df).select(*fact_columns())


def select_weighted_songplays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Like `select_songplays`, but count duplicate catalogue rows in `copies` to avoid join fan-out."""
    songs = select_song_ids(catalogue)
    joined_df = versioned_lookup_join(
        events, songs.groupBy(*songs.columns).count(), SONG_KEY_COLUMNS
    )
    return joined_df.select(
        *fact_columns(), F.coalesce("count", F.lit(1)).alias("copies")
    )


def select_users(events: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return plays(events).select(*USERS.columns, *extra_columns)


def select_songs(catalogue: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return catalogue.select(*SONGS.columns, *extra_columns)


def select_artists(catalogue: DataFrame) -> DataFrame:
    attribute_columns = (
        F.col(f"artist_{name}").alias(name) for name in ARTISTS.columns[1:]
    )
    return catalogue.select("artist_id", *attribute_columns)


def select_time(events: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return events.select(
        F.col("ts").alias("start_time"),
        F.hour("ts").alias("hour"),
        F.dayofmonth("ts").alias("day"),
        week_of_year("ts").alias("week"),
        month_name("ts").alias("month"),
        F.year("ts").alias("year"),
        weekday_name("ts").alias("weekday"),
        *extra_columns,
    )


def select_valid_songplays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the valid fact rows without writing them or generating identity keys."""
    return select_songplays(events, catalogue).filter(is_valid(SONGPLAYS))


class InsertStep(NamedTuple):
    """A target star table and the function that selects its rows from staged events and catalogue.

    Each output row is derived from one row of the `source` staging table.
    """

    spec: TableSpec
    source: TableSpec
    select: Callable[[DataFrame, DataFrame], DataFrame]


INSERTS = (
    InsertStep(SONGPLAYS, EVENT_STAGING, select_songplays),
    InsertStep(USERS, EVENT_STAGING, lambda events, catalogue: select_users(events)),
    InsertStep(SONGS, SONG_STAGING, lambda events, catalogue: select_songs(catalogue)),
    InsertStep(
        ARTISTS, SONG_STAGING, lambda events, catalogue: select_artists(catalogue)
    ),
    InsertStep(TIME, EVENT_STAGING, lambda events, catalogue: select_time(events)),
)
