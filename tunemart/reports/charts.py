"""Song and artist popularity reports: weekly charts, top artists and catalogue reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemart.functions.calendar import week_start
from tunemart.functions.events import (
    SONG_KEY_COLUMNS,
    is_paid,
    plays,
    count_plays_and_listeners,
)
from tunemart.operators.joins import lookup_join, materialise_for_size_estimate
from tunemart.operators.ranking import top_n_per_group
from tunemart.plans.star import key_by_song


def weekly_chart(events: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top N songs per week, with the previous week's rank and weeks on the chart."""
    weekly_counts = (
        plays(events, "ts", *SONG_KEY_COLUMNS)
        .groupBy(week_start("ts").alias("week_start"), *SONG_KEY_COLUMNS)
        .agg(*count_plays_and_listeners())
    )
    chart = top_n_per_group(
        weekly_counts,
        ["week_start"],
        [F.desc("plays"), F.desc("listeners"), *SONG_KEY_COLUMNS],
        top_n,
    )
    song_window = Window.partitionBy(*SONG_KEY_COLUMNS).orderBy("week_start")
    charted_last_week = (
        F.datediff("week_start", F.lag("week_start").over(song_window)) == 7
    )
    return chart.select(
        "week_start",
        "place",
        *SONG_KEY_COLUMNS,
        "plays",
        "listeners",
        F.when(charted_last_week, F.lag("place").over(song_window)).alias(
            "previous_place"
        ),
        F.row_number().over(song_window).alias("weeks_on_chart"),
    )


def local_favourites(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top N artists per location, with their lift (local / overall share of plays)."""
    play_counts = (
        plays(events, "artist", "location")
        .groupBy("location", "artist")
        .agg(F.count("*").alias("plays"))
    )
    location_totals = play_counts.groupBy("location").agg(
        F.sum("plays").alias("location_plays")
    )
    artist_totals = play_counts.groupBy("artist").agg(
        F.sum("plays").alias("artist_plays")
    )
    total_plays = plays(events, "artist", "location").agg(F.count("*")).scalar()

    top_artists = top_n_per_group(
        play_counts, ["location"], [F.desc("plays"), "artist"], top_n
    )
    local_share = F.col("plays") / F.col("location_plays")
    with_location_totals = materialise_for_size_estimate(
        top_artists.join(location_totals, "location")
    )
    return lookup_join(with_location_totals, artist_totals, ["artist"], "inner").select(
        "location",
        "place",
        "artist",
        "plays",
        local_share.alias("local_share"),
        (local_share / (F.col("artist_plays") / total_plays)).alias("lift"),
    )


def catalogue_reach(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count titles, played titles, plays, paid plays and listeners for each catalogue artist."""
    song_artists = key_by_song(catalogue, "artist_id").distinct()
    user_song_plays = (
        plays(events, *SONG_KEY_COLUMNS)
        .groupBy(*SONG_KEY_COLUMNS, "user_id")
        .agg(F.count("*").alias("plays"), F.count_if(is_paid()).alias("paid_plays"))
    )
    matched_plays = lookup_join(
        user_song_plays,
        song_artists,
        SONG_KEY_COLUMNS,
        "inner",
        skew_of=plays(events, *SONG_KEY_COLUMNS),
    )
    artist_reach = matched_plays.groupBy("artist_id").agg(
        F.count_distinct("song").alias("played_titles"),
        F.sum("plays").alias("plays"),
        F.sum("paid_plays").alias("paid_plays"),
        F.count_distinct("user_id").alias("listeners"),
    )
    title_counts = catalogue.groupBy("artist_id").agg(
        F.count_distinct("title").alias("titles")
    )
    return title_counts.join(artist_reach, "artist_id", "left").fillna(0)


def plays_by_origin(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count plays and listeners by artist location (10-degree grid cell) and release decade.

    Uses the latest catalogue record for each song.
    """
    record = F.struct("load_date", "year", "artist_latitude", "artist_longitude").alias(
        "record"
    )
    latest_records = (
        key_by_song(catalogue, record)
        .groupBy(*SONG_KEY_COLUMNS)
        .agg(F.max("record").alias("record"))
    )
    latitude = F.col("record.artist_latitude")
    longitude = F.col("record.artist_longitude")
    has_coordinates = latitude.isNotNull() & longitude.isNotNull()
    year = F.col("record.year")
    origins = latest_records.select(
        *SONG_KEY_COLUMNS,
        F.when(has_coordinates, _floor_to_ten(latitude.cast("bigint"))).alias(
            "latitude_band"
        ),
        F.when(has_coordinates, _floor_to_ten(longitude.cast("bigint"))).alias(
            "longitude_band"
        ),
        F.when(year > 0, _floor_to_ten(year)).alias("decade"),
    )
    return (
        lookup_join(
            plays(events, *SONG_KEY_COLUMNS),
            materialise_for_size_estimate(origins),
            SONG_KEY_COLUMNS,
            "inner",
        )
        .groupBy("latitude_band", "longitude_band", "decade")
        .agg(*count_plays_and_listeners())
    )


def _floor_to_ten(value: Column) -> Column:
    return value - F.pmod(value, F.lit(10))
