"""Approximate counts and quantiles using fixed-size sketches that merge before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.calendar import (
    date_of,
    month_start,
    seconds_between,
    week_start,
)
from tunemart.functions.events import SONG_KEY_COLUMNS, filter_not_null, plays
from tunemart.schema import Field, TableSpec

# A HyperLogLog sketch with 2**14 registers uses at most 16 kB and has about 0.8% relative error.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

LISTENER_SKETCHES = TableSpec(
    "listener_sketches",
    (Field("play_date", "date"), Field("sketch", "binary")),
    sort_by=("play_date",),
)


def estimate_artist_listeners(events: DataFrame) -> DataFrame:
    """Return the exact play count and approximate distinct listener count per artist."""
    return (
        plays(events, "artist", "user_id")
        .groupBy("artist")
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_estimate(_listener_sketch()).alias("listeners"),
        )
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build `LISTENER_SKETCHES` rows. For late events, append another sketch for the same day."""
    plays_by_day = plays(events, "ts", "user_id").groupBy(
        date_of("ts").alias("play_date")
    )
    return plays_by_day.agg(_listener_sketch().alias("sketch"))


def estimate_period_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per day, week and month by merging daily sketches."""
    play_date = F.col("play_date")
    period_starts = {
        "day": play_date,
        "week": week_start(play_date),
        "month": month_start(play_date),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(sketches.columns, list(period_starts), "period", "period_start")
        .groupBy("period", "period_start")
        .agg(
            F.size(F.collect_set(play_date)).alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"),
        )
    )


def estimate_session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles, grouped by session start month."""
    sessions = (
        filter_not_null(events, "session_id", "ts")
        .groupBy("session_id")
        .agg(
            month_start(F.min("ts")).alias("month_start"),
            seconds_between(F.min("ts"), F.max("ts")).cast("double").alias("seconds"),
        )
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly_stats = sessions.groupBy("month_start").agg(
        F.count("*").alias("sessions"),
        F.percentile_approx("seconds", probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "quantiles"))
    return monthly_stats.select(
        "*", quantiles.alias("percent", "duration_seconds")
    ).select("month_start", "percent", "sessions", "duration_seconds")


def find_heavy_hitter_songs(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find songs with at least `min_share` of all plays, without shuffling the long tail.

    The first pass finds candidates using 2 / `min_share` frequent-item counters per task, which
    guarantees no false negatives. The second pass counts those candidates exactly.
    """
    play_events = plays(events, *SONG_KEY_COLUMNS).withColumn(
        "song_hash", F.xxhash64(*SONG_KEY_COLUMNS)
    )
    candidate_hashes = play_events.stat.freqItems(["song_hash"], min_share / 2).first()[
        0
    ]
    candidates_sql = (
        ", ".join(f"{song_hash}L" for song_hash in candidate_hashes) or "NULL"
    )
    return (
        play_events.filter(f"song_hash IN ({candidates_sql})")
        .groupBy(*SONG_KEY_COLUMNS)
        .agg(F.count("*").alias("estimated_plays"))
        .withColumn(
            "total_plays", plays(events, *SONG_KEY_COLUMNS).agg(F.count("*")).scalar()
        )
        .filter(F.col("estimated_plays") / F.col("total_plays") >= min_share)
    )


def _listener_sketch() -> Column:
    return F.hll_sketch_agg("user_id", _SKETCH_BITS)
