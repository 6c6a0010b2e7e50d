"""Catalogue match rates, plus normalised, fuzzy and duration-based alternatives to the exact join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemart.functions.calendar import date_of
from tunemart.functions.events import (
    SONG_KEY_COLUMNS,
    filter_not_null,
    plays,
    sum_or_zero,
    user_or_unknown,
)
from tunemart.functions.text import normalise_text
from tunemart.operators.edit_distance import edit_distance_join
from tunemart.operators.frames import union_all
from tunemart.operators.joins import lookup_join, materialise_for_size_estimate
from tunemart.plans.star import key_by_song


def compute_match_rate(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the daily catalogue match rate, with unmatched plays counted by reason."""
    songs = materialise_for_size_estimate(
        key_by_song(catalogue).distinct().withColumn("has_song", F.lit(True))
    )
    artists = materialise_for_size_estimate(
        songs.select("artist").distinct().withColumn("has_artist", F.lit(True))
    )
    play_events = plays(events, "ts")
    has_song_key = F.col("artist").isNotNull() & F.col("song").isNotNull()
    # Only unmatched plays need the artist lookup, so pre-aggregating leaves few rows to join.
    play_counts = (
        lookup_join(play_events, songs, SONG_KEY_COLUMNS)
        .groupBy(
            date_of("ts").alias("play_date"),
            "has_song",
            F.when(has_song_key & F.col("has_song").isNull(), F.col("artist")).alias(
                "artist"
            ),
        )
        .count()
    )
    match_status = (
        F.when(F.col("has_song"), "matched_plays")
        .when(F.col("artist").isNull(), "unnamed")
        .when(F.col("has_artist"), "unknown_title")
        .otherwise("unknown_artist")
    )
    statuses = ("unnamed", "matched_plays", "unknown_title", "unknown_artist")
    return (
        play_counts.join(artists, "artist", "left")
        .groupBy("play_date")
        .agg(
            sum_or_zero("count").alias("plays"),
            *(
                sum_or_zero(F.when(match_status == name, F.col("count"))).alias(name)
                for name in statuses
            ),
        )
        .withColumn("match_rate", F.col("matched_plays") / F.col("plays"))
    )


def unmatched_songs(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the played songs, as logged, that have no exact catalogue match, with play counts.

    Uses a single aggregation over the union of both inputs. Spark would push an anti-join below
    the aggregation and shuffle every play of a popular song to the same task.
    """
    catalogue_keys = key_by_song(catalogue, F.lit(True).alias("is_listed"))
    return (
        union_all(
            [plays(events, *SONG_KEY_COLUMNS).select(*SONG_KEY_COLUMNS), catalogue_keys]
        )
        .groupBy(*SONG_KEY_COLUMNS)
        .agg(F.count("*").alias("plays"), F.count("is_listed").alias("catalogue_rows"))
        .filter(F.col("catalogue_rows") == 0)
        .drop("catalogue_rows")
    )


def find_normalised_matches(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Look up each unmatched song in the catalogue, ignoring case, whitespace and Unicode form."""
    normalised_keys = {
        f"normal_{name}": normalise_text(F.col(name)) for name in SONG_KEY_COLUMNS
    }
    candidates = (
        key_by_song(filter_not_null(catalogue, "song_id"), "song_id")
        .withColumns(normalised_keys)
        .groupBy(*normalised_keys)
        .agg(
            F.count_distinct("song_id").alias("candidates"),
            F.min("song_id").alias("song_id"),
        )
    )
    return (
        unmatched_songs(events, catalogue)
        .withColumns(normalised_keys)
        .join(candidates, list(normalised_keys), "left")
        .select(
            *SONG_KEY_COLUMNS,
            "plays",
            F.zeroifnull("candidates").alias("candidates"),
            "song_id",
        )
    )


def find_fuzzy_matches(
    events: DataFrame, catalogue: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each unmatched song, find the same artist's closest title within `max_distance` edits."""
    titles = (
        filter_not_null(catalogue, "song_id")
        .groupBy(F.col("artist_name").alias("artist"), "title")
        .agg(F.min("song_id").alias("song_id"))
    )
    unmatched = materialise_for_size_estimate(unmatched_songs(events, catalogue))
    candidates = edit_distance_join(
        unmatched,
        materialise_for_size_estimate(titles),
        ["artist"],
        ("song", "title"),
        max_distance,
    )
    best_matches = candidates.groupBy(*SONG_KEY_COLUMNS, "plays").agg(
        F.min(F.struct("distance", "song_id", "title")).alias("best")
    )
    return best_matches.select(
        *SONG_KEY_COLUMNS, "best.song_id", "best.title", "best.distance", "plays"
    )


def find_duration_matches(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return exactly one row per play, matched to the song version with the closest duration."""
    play_events = plays(events, "ts")
    versions = materialise_for_size_estimate(
        _find_nearest_versions(
            filter_not_null(play_events, *SONG_KEY_COLUMNS), catalogue
        )
    )
    # Wrap the length in a struct to make it a null-safe join key.
    length_key = {"length": F.struct(F.col("length").cast("bigint").alias("seconds"))}
    matched = lookup_join(
        play_events.withColumns(length_key),
        versions.withColumns(length_key),
        [*SONG_KEY_COLUMNS, "length"],
    )
    return matched.select(
        F.col("ts").alias("start_time"),
        user_or_unknown(),
        "session_id",
        "song_id",
        "artist_id",
        "length_gap",
    )


def _find_nearest_versions(play_events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find the catalogue version with the closest duration for each played song and length.

    Lengths and durations are sorted together, so each length is compared only with the nearest
    duration on either side. A song has at most two rows per whole second, regardless of play count.
    """
    seconds = F.col("seconds")
    lengths = play_events.select(
        *SONG_KEY_COLUMNS, F.col("length").cast("bigint").alias("seconds")
    ).distinct()
    ids = F.struct("song_id", "artist_id").alias("ids")
    durations = (
        key_by_song(
            filter_not_null(catalogue, "song_id"),
            ids,
            F.expr("bigint(duration) AS seconds"),
        )
        .groupBy(*SONG_KEY_COLUMNS, seconds)
        .agg(F.struct(F.min("ids").alias("ids"), seconds).alias("version"))
    )
    song_window = Window.partitionBy(*SONG_KEY_COLUMNS)
    nearest_below = F.last("version", ignorenulls=True).over(
        song_window.orderBy(seconds)
    )
    nearest_above = F.last("version", ignorenulls=True).over(
        song_window.orderBy(seconds.desc())
    )
    candidates = F.when(
        seconds.isNull(), F.array(F.min("version").over(song_window))
    ).otherwise(F.array(nearest_below, nearest_above))
    best_match = F.array_min(
        F.transform(
            F.array_compact("options"),
            lambda version: F.struct(
                F.abs(seconds - version["seconds"]).alias("length_gap"),
                version["ids"].alias("ids"),
            ),
        )
    )
    return (
        union_all([lengths, durations])
        .withColumn("options", candidates)
        .filter(F.col("version").isNull())
        .select(*SONG_KEY_COLUMNS, seconds.alias("length"), best_match.alias("best"))
        .select(*SONG_KEY_COLUMNS, "length", "best.ids.*", "best.length_gap")
    )
