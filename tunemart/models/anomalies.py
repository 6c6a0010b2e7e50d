"""Anomaly detection for accounts whose listening suggests automation or account sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.calendar import date_of
from tunemart.functions.events import SONG_KEY_COLUMNS, plays
from tunemart.storage.scratch import materialize

# Each signal increases with automation or account sharing.
SIGNALS = (
    "plays_per_day",
    "hours_per_day",
    "peak_hourly_plays",
    "plays_per_song",
    "active_days",
)

# In a normal distribution, the 90th percentile lies this many standard deviations above the median.
_P90_Z_SCORE = 1.2816
_MIN_DEVIATION = 0.1


def compute_anomaly_scores(events: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return each listener's signals, anomaly `score`, `main_signal` and `is_unusual` flag.

    Each signal is log-transformed and converted to a robust z-score. The centre and scale are
    estimated from quantiles, so outliers cannot shift the baseline. The score is the Euclidean
    norm of the positive z-scores.
    """
    signals = materialize(_compute_signals(plays(events, "ts", "user_id")), "signals")
    quantiles = signals.agg(
        *(F.percentile_approx(F.log(name), [0.5, 0.9]) for name in SIGNALS)
    )
    z_scores = {}
    for name, signal_quantiles in zip(SIGNALS, quantiles.first()):
        median, p90 = signal_quantiles or (0.0, 0.0)
        robust_stddev = max((p90 - median) / _P90_Z_SCORE, _MIN_DEVIATION)
        z_scores[name] = F.greatest((F.log(name) - median) / robust_stddev, F.lit(0.0))

    score = F.sqrt(sum(z * z for z in z_scores.values()))
    top_signal = F.greatest(
        *(
            F.struct(z_scores[name].alias("excess"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    return signals.withColumns(
        {
            "score": score,
            "main_signal": F.when(score > 0, top_signal["name"]),
            "is_unusual": score >= threshold,
        }
    )


def _compute_signals(play_events: DataFrame) -> DataFrame:
    hourly_counts = play_events.groupBy(
        "user_id", date_of("ts").alias("day"), F.hour("ts")
    ).count()
    activity_stats = hourly_counts.groupBy("user_id").agg(
        F.sum("count").alias("plays"),
        F.count("*").alias("active_hours"),
        F.max("count").alias("peak_hourly_plays"),
        F.count_distinct("day").alias("active_days"),
    )
    song_counts = play_events.groupBy("user_id").agg(
        F.count_distinct(F.struct(*SONG_KEY_COLUMNS)).alias("songs")
    )
    return activity_stats.join(song_counts, "user_id").selectExpr(
        "user_id",
        "plays",
        "plays / active_days AS plays_per_day",
        "active_hours / active_days AS hours_per_day",
        "peak_hourly_plays",
        "plays / songs AS plays_per_song",
        "active_days",
    )
